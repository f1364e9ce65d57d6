SELECT id, min(id) OVER purchase AS first_id, count(*) OVER purchase AS group_size
FROM ${lot_rows}
WHERE sym IS NOT NULL AND shares IS NOT NULL AND buy_date IS NOT NULL AND buy_price IS NOT NULL
WINDOW purchase AS (
    PARTITION BY lower(trim(holder, ' ')), lower(trim(account, ' ')), lower(trim(sym, ' ')), shares, buy_date, buy_price
)
QUALIFY group_size > 1
