WITH labelled AS (
    SELECT value, unnest(['sector', 'industry', 'cap_class']) AS dimension,
           unnest([sector, industry, market_cap_class]) AS given
    FROM ${open_lots} LEFT JOIN ${company_profiles} ON ticker = sym
)
SELECT dimension, coalesce(nullif(given, ''), 'Unclassified') AS label, count(*) AS open_positions,
       sum(value) AS open_market_value,
       sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY dimension), 0) * 100 AS pct_of_portfolio
FROM labelled
GROUP BY 1, 2
