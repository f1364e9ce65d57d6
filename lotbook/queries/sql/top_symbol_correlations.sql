WITH most_held AS (
    SELECT ticker
    FROM ${lots_with_ticker} WHERE close_date IS NULL GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 50
),
returns AS (SELECT ticker, date, daily_return AS r FROM ${plausible_returns} JOIN most_held USING (ticker))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation,
       covar_samp(a.r, b.r) AS covariance
FROM returns a JOIN returns b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY 1, 2
HAVING count(*) >= 30
