WITH bars AS (
    SELECT ticker, date, contains(ticker, '.AS') AS market,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS earlier
    FROM ${stage_prices}
    WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM bars JOIN (SELECT DISTINCT market, date AS day FROM bars) USING (market)
WHERE day > earlier AND day < date
GROUP BY ticker, date
