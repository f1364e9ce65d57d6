WITH loads AS (
    SELECT DISTINCT ON (ticker, date, metafile_modified) *, (open, high, low, close, volume) AS state
    FROM ${price_rows}
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    ORDER BY metafile_name DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
),
starts AS (
    FROM loads QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker, date ORDER BY metafile_modified)
)
SELECT ticker, date, (row_number() OVER by_load)::INT AS version, open, high, low, close, volume,
       metafile_modified AS valid_from, lead(metafile_modified) OVER by_load AS valid_to
FROM starts
WINDOW by_load AS (PARTITION BY ticker, date ORDER BY metafile_modified)
