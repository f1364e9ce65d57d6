WITH symbols AS (
    SELECT holder, sym, count(*) AS lots, sum(value) AS cost, sum(sum(value)) OVER (PARTITION BY holder) AS total,
           CASE WHEN sym IS NOT NULL AND total > 0 THEN cost / total END AS weight
    FROM ${open_lots}
    GROUP BY holder, sym
)
SELECT holder, sum(cost) AS open_market_value, sum(lots)::BIGINT AS open_positions, count(sym) AS distinct_symbols,
       max(weight) AS largest_weight, sum(weight * weight) AS concentration
FROM symbols
GROUP BY holder
