SELECT ticker, max(date) AS window_start, DATE '2024-06-29' AS window_end
FROM (SELECT DISTINCT ticker FROM ${lots_with_ticker}) LEFT JOIN ${price_rows} USING (ticker)
GROUP BY ticker
