SELECT holder, last_date AS date, count(*) AS lots, sum(cost_basis) AS cost_basis, sum(market_value) AS market_value,
       count(benchmark_market_value) AS compared_lots,
       sum(market_value) FILTER (benchmark_market_value IS NOT NULL) AS compared_market_value,
       sum(benchmark_market_value) AS benchmark_market_value
FROM ${gain_loss_history}
WHERE holder IS NOT NULL AND last_date IS NOT NULL AND cost_basis IS NOT NULL AND market_value IS NOT NULL
GROUP BY holder, last_date
