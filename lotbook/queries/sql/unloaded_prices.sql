-- The landed bars that the price table's ledger lacks, as raw rows.
SELECT * EXCLUDE (file_path), file_path AS metafile_name, TIMESTAMP '2024-06-29 01:00:00' AS metafile_modified
FROM landed_bars
WHERE ends_with(file_path, '.parquet') AND file_path NOT IN (
    SELECT load_ledger.metafile_name FROM load_ledger
    WHERE target_schema = 'raw' AND target_table = 'stock_open_close_prices'
)
