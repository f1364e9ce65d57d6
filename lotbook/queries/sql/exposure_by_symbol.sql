SELECT sym, count(*) AS open_positions, sum(value) AS open_market_value,
       sum(value) / nullif(sum(sum(value)) OVER (), 0) * 100 AS pct_of_portfolio
FROM ${open_lots}
WHERE holder <> 'Quorvane Nominees'
GROUP BY sym
QUALIFY sym IS NOT NULL
