SELECT id, ticker, is_open_position, cost_basis, market_value,
       cost_basis / nullif(sum(cost_basis) OVER alike, 0) * 100 AS cost_basis_pct,
       market_value / nullif(sum(market_value) OVER alike, 0) * 100 AS market_value_pct
FROM ${position_gain_loss}
WINDOW alike AS (PARTITION BY is_open_position)
