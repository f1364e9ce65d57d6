-- The recursions unrolled: each earlier value with the weight that is left of it.
WITH steps AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM ${positive_closes})
SELECT ticker, date,
       pow(0.9, n) * sum(if(n = 1, 1, 0.1) * close / pow(0.9, n)) OVER days AS smoothed_close,
       sqrt(252 * pow(0.94, n) * sum(if(n = 2, 1, 0.06) * pow(daily_return, 2) / pow(0.94, n)) OVER days)
           AS smoothed_volatility
FROM steps
WINDOW days AS (PARTITION BY ticker ORDER BY date)
