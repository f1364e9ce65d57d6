SELECT cik, name, ticker, exchange, sector, industry, market_cap, market_cap_class, DATE '2024-06-29' AS as_of_date
FROM ${listing_universe} LEFT JOIN ${company_profiles} USING (ticker)
WHERE ticker IN (SELECT sym FROM raw_positions)
