WITH ranked AS (
    SELECT *, NOT isnan(open) AND row_number() OVER (
        PARTITION BY ticker, date, isnan(open)
        ORDER BY metafile_modified DESC, metafile_name DESC, open DESC, if(isnan(high), NULL, high) DESC,
                 if(isnan(low), NULL, low) DESC, if(isnan(close), NULL, close) DESC, volume DESC
    ) = 1 AS is_current
    FROM raw_prices
)
SELECT if(is_current OR metafile_modified >= TIMESTAMP '2024-06-01', 'raw', 'archive') AS location,
       * EXCLUDE (is_current)
FROM ranked
