SELECT (row_number() OVER (ORDER BY open_market_value DESC, sym))::INT AS rank, sym, open_market_value,
       open_market_value / nullif(total_value, 0) * 100 AS pct_of_portfolio,
       total_value, open_positions, distinct_symbols, holders
FROM (SELECT sym, sum(value) AS open_market_value FROM ${open_lots} WHERE sym IS NOT NULL GROUP BY sym),
     ${exposure_headline}
QUALIFY rank <= 15
