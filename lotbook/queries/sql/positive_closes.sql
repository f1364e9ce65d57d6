-- Dated bars with a positive close, each beside the one before it.
SELECT ticker, date, close_price AS close,
       lag(date) OVER days AS previous_date,
       lag(close_price) OVER days AS previous_close,
       close_price / lag(close_price) OVER days - 1 AS daily_return
FROM ${stage_prices}
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close_price > 0
WINDOW days AS (PARTITION BY ticker ORDER BY date)
