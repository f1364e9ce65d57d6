WITH holdings AS (
    SELECT holder, ticker, count(*) AS lots, sum(shares) AS shares, sum(cost_basis) AS cost,
           sum(market_value) AS market_value
    FROM ${position_gain_loss}
    WHERE is_open_position AND holder IS NOT NULL AND cost_basis IS NOT NULL AND shares > 0 AND last_price > 0
    GROUP BY holder, ticker
)
SELECT holder, (row_number() OVER (PARTITION BY holder ORDER BY market_value DESC, ticker))::INT AS rank,
       ticker, lots, shares, cost / shares AS average_cost, market_value,
       market_value / sum(market_value) OVER (PARTITION BY holder) * 100 AS weight_pct
FROM holdings
QUALIFY rank <= 15
