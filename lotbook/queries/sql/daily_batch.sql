-- The rows that the daily ingestion appends, without the names that Spark gives the landed files.
SELECT bar.*, 'year=2024/month=06/day=29' AS run_folder, TIMESTAMP '2024-06-29 01:00:00' AS metafile_modified
FROM ${provider_bars} bar JOIN ${daily_fetch_plan} USING (ticker)
WHERE date BETWEEN coalesce(window_start, '-infinity') AND window_end
