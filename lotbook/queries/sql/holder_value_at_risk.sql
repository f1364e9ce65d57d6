WITH returns AS (SELECT ticker, date, daily_return FROM ${positive_closes} WHERE daily_return IS NOT NULL),
scenarios AS (SELECT date FROM returns WHERE ticker = 'CSPX.AS' ORDER BY date DESC LIMIT 250),
losses AS (
    SELECT holder, sum(market_value) AS total, -sum(market_value * coalesce(daily_return, 0)) AS loss
    FROM (FROM ${position_gain_loss}, scenarios) LEFT JOIN returns USING (ticker, date)
    WHERE is_open_position AND holder IS NOT NULL AND market_value > 0
    GROUP BY holder, date
    QUALIFY row_number() OVER (PARTITION BY holder ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY holder) / 20)
)
SELECT holder, max(total) AS market_value, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM losses
GROUP BY holder
