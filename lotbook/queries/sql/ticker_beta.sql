WITH returns AS ${plausible_returns},
pairs AS (
    SELECT own.ticker, own.daily_return AS y, benchmark.daily_return AS x
    FROM returns own JOIN returns benchmark USING (date, previous_date)
    WHERE benchmark.ticker = 'CSPX.AS' AND own.ticker <> 'CSPX.AS'
)
SELECT ticker, count(*) AS days, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       stddev_samp(y) * sqrt(252) AS volatility
FROM pairs
GROUP BY ticker
HAVING count(*) >= 30
