SELECT mode, if(mode = 'incremental', window_start, NULL) AS max_date, list(ticker ORDER BY ticker) AS tickers,
       count(*) AS ticker_count
FROM ${daily_fetch_plan}, (VALUES ('incremental'), ('full_refresh')) modes(mode)
GROUP BY 1, 2
