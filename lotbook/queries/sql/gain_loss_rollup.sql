SELECT CASE grouping(holder, account) WHEN 0 THEN 'account' WHEN 1 THEN 'holder' ELSE 'total' END AS level,
       holder, account, count(*) AS lots, count(*) - count(gain_loss) AS unvalued_lots,
       coalesce(sum(cost_basis) FILTER (gain_loss IS NOT NULL), 0) AS cost_basis,
       coalesce(sum(market_value) FILTER (gain_loss IS NOT NULL), 0) AS market_value,
       coalesce(sum(gain_loss) FILTER (is_open_position), 0) AS unrealised_gain,
       coalesce(sum(gain_loss) FILTER (NOT is_open_position), 0) AS realised_gain
FROM ${position_gain_loss}
GROUP BY ROLLUP (holder, account)
