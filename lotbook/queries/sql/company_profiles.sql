SELECT ticker, sector, industry, if(isnan(cap), NULL, cap) AS market_cap,
       CASE WHEN market_cap >= 200e9 THEN 'mega' WHEN market_cap >= 10e9 THEN 'large'
            WHEN market_cap >= 2e9 THEN 'mid' WHEN market_cap >= 250e6 THEN 'small'
            WHEN market_cap IS NOT NULL THEN 'micro' END AS market_cap_class
FROM (SELECT *, coalesce(fast_market_cap, info_market_cap) AS cap FROM company_info)
