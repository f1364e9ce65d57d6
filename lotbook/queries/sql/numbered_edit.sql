-- The edited lots with NaN as null and an id for each new row.
WITH raw_positions AS (FROM edited_positions)
SELECT * REPLACE (
    coalesce(id, coalesce(max(id) OVER (), 0) + count(*) FILTER (id IS NULL) OVER (ORDER BY row_no)) AS id
)
FROM ${lot_rows}
