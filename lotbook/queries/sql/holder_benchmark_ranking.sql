WITH index_bars AS (
    SELECT date, open_price AS open, close_price AS close FROM ${stage_prices}
    WHERE ticker = 'CSPX.AS' AND open_price > 0 AND close_price > 0
),
compared AS (
    SELECT holder, cost_basis, market_value, cost_basis / arg_min(open, date) * arg_max(close, date) AS in_index
    FROM ${position_gain_loss} JOIN index_bars ON date BETWEEN buy_date AND last_date
    WHERE holder IS NOT NULL AND market_value IS NOT NULL AND cost_basis > 0
    GROUP BY id, holder, cost_basis, market_value, buy_date
    HAVING min(date) <= buy_date + 5
)
SELECT *, row_number() OVER (ORDER BY relative_value DESC, holder) AS rank
FROM (
    SELECT holder, count(*) AS lots, sum(cost_basis) AS cost_basis, sum(market_value) AS market_value,
           sum(in_index) AS benchmark_value, sum(market_value) / sum(in_index) AS relative_value
    FROM compared
    GROUP BY holder
)
