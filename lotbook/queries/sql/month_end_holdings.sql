WITH ends AS (
    SELECT last_day(month) AS month_end FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) months(month)
),
held AS (
    SELECT month_end, holder, account, ticker, sum(shares) AS shares, sum(shares * buy_price) AS cost_basis
    FROM ${lots_with_ticker} JOIN ends ON buy_date <= month_end AND (close_date IS NULL OR close_date > month_end)
    WHERE buy_price IS NOT NULL AND shares > 0
    GROUP BY month_end, holder, account, ticker
)
SELECT held.*, date AS price_date, close AS price, shares * close AS market_value
FROM held ASOF LEFT JOIN ${positive_closes} bar ON bar.ticker = held.ticker AND month_end >= date
