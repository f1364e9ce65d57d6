-- The raw price rows that have an open, with NaN as null.
SELECT * REPLACE (
    if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close
)
FROM raw_prices
WHERE NOT isnan(open)
