-- The stored lots, with NaN as null.
SELECT * REPLACE (
    if(isnan(shares), NULL, shares) AS shares,
    if(isnan(buy_price), NULL, buy_price) AS buy_price,
    if(isnan(close_price), NULL, close_price) AS close_price
)
FROM raw_positions
