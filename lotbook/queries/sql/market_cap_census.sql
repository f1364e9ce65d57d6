SELECT exchange, sector, market_cap_class, count(*) AS tickers, sum(market_cap) AS total_market_cap
FROM (SELECT DISTINCT exchange, ticker FROM ${listing_universe} WHERE ticker IS NOT NULL)
LEFT JOIN ${company_profiles} USING (ticker)
GROUP BY ALL
