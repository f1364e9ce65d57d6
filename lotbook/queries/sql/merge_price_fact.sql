WITH versions AS (
    SELECT *, (open_price, high_price, low_price, close_price, traded_volume) AS state
    FROM (
        SELECT *, false AS is_incoming FROM ${stage_prices}
        UNION ALL (WITH raw_prices AS ${unloaded_prices} SELECT *, true FROM ${stage_prices})
    )
),
merged AS (
    SELECT *, CASE WHEN NOT is_incoming THEN 'unchanged'
                   WHEN lag(is_incoming) OVER bar IS NULL THEN 'inserted'
                   WHEN state IS DISTINCT FROM lag(state) OVER bar THEN 'updated'
                   ELSE 'unchanged' END AS action
    FROM versions
    WINDOW bar AS (PARTITION BY ticker, date ORDER BY is_incoming)
    QUALIFY lead(is_incoming) OVER bar IS NULL
)
SELECT ticker, date, open_price, high_price, low_price, close_price, traded_volume,
       row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1 AS is_latest_price, action
FROM merged
