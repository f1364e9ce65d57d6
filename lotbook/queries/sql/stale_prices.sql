SELECT ticker, if(window_start IS NULL, 'never_priced', 'stale') AS status, window_start AS last_date,
       (window_end - window_start)::INT AS days_stale, count(*) AS open_lots, count(DISTINCT holder) AS holders,
       sum(shares * buy_price) AS cost_basis
FROM ${lots_with_ticker} JOIN ${daily_fetch_plan} USING (ticker)
WHERE close_date IS NULL AND (window_start IS NULL OR window_end - window_start > 30)
GROUP BY ticker, window_start, window_end
