SELECT holder, sym, coalesce(shares * buy_price, 0) AS value
FROM ${lot_rows}
WHERE close_date IS NULL AND holder IS NOT NULL
