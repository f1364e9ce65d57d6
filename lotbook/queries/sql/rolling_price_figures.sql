SELECT ticker, date,
       if(row_number() OVER days >= 20, avg(close) OVER (days ROWS 19 PRECEDING), NULL) AS mean_20,
       if(row_number() OVER days >= 50, avg(close) OVER (days ROWS 49 PRECEDING), NULL) AS mean_50,
       if(row_number() OVER days >= 200, avg(close) OVER (days ROWS 199 PRECEDING), NULL) AS mean_200,
       max(close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS high_52w,
       min(close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS low_52w,
       if(row_number() OVER days > 20, stddev_samp(daily_return) OVER (days ROWS 19 PRECEDING) * sqrt(252), NULL)
           AS volatility_20
FROM ${positive_closes}
WINDOW days AS (PARTITION BY ticker ORDER BY date)
