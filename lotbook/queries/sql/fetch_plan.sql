WITH runs AS (
    SELECT *, coalesce(list_distinct(tickers), []) AS named, try_cast(regexp_extract(period, '^\d+') AS INT) AS amount,
           CASE WHEN len(named) = 0 THEN if(full_refresh, 'full_refresh', 'incremental')
                WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 'dates'
                WHEN regexp_full_match(period, '\d{1,3}(d|mo|y)|max') THEN 'period'
                ELSE 'invalid' END AS mode
    FROM fetch_configs
)
SELECT run_id, ticker, mode,
       CASE WHEN contains(ticker, '.AS') THEN 'eod' WHEN ticker IS NOT NULL THEN 'wide' END AS provider,
       CASE mode WHEN 'dates' THEN start_date WHEN 'period' THEN (DATE '2024-06-29' - CASE right(period, 1)
           WHEN 'd' THEN to_days(amount) WHEN 'o' THEN to_months(amount) WHEN 'y' THEN to_years(amount) END)::DATE
       END AS window_start,
       CASE mode WHEN 'dates' THEN end_date WHEN 'period' THEN DATE '2024-06-29' END AS window_end
FROM (SELECT *, unnest(if(len(named) = 0, [NULL], named)) AS ticker FROM runs)
