WITH wanted AS (
    SELECT ticker, mode, if(contains(ticker, '.AS'), 'eod', 'wide') AS provider,
           if(mode = 'incremental', window_start, NULL) AS window_start, window_end
    FROM ${daily_fetch_plan}, (VALUES ('incremental'), ('full_refresh')) modes(mode)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY mode, provider, window_start ORDER BY ticker) - 1 AS place FROM wanted
)
SELECT mode, provider, window_start, window_end, place // if(provider = 'eod', 1, 100) + 1 AS request_no,
       list(ticker ORDER BY ticker) AS tickers, count(*) AS ticker_count
FROM placed
GROUP BY ALL
