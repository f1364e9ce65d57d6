WITH loaded AS (SELECT metafile_name, count(*) AS n FROM raw_prices GROUP BY 1),
recorded AS (
    SELECT metafile_name, count(*) AS n FROM load_ledger
    WHERE target_schema = 'raw' AND target_table = 'stock_open_close_prices'
    GROUP BY 1
)
SELECT metafile_name, coalesce(loaded.n, 0) AS table_rows, coalesce(recorded.n, 0) AS ledger_rows,
       CASE WHEN ledger_rows = 0 THEN 'unrecorded' WHEN ledger_rows > 1 THEN 'recorded_twice'
            WHEN table_rows = 0 THEN 'no_rows' ELSE 'ok' END AS status
FROM loaded FULL JOIN recorded USING (metafile_name)
