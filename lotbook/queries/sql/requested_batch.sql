-- The rows that explicit requests bring, without the names that Spark gives the landed files.
SELECT *, TIMESTAMP '2024-06-29 01:00:00' AS metafile_modified
FROM ${provider_bars} bar
SEMI JOIN ${fetch_plan} request
    ON request.ticker = bar.ticker AND date BETWEEN coalesce(window_start, '-infinity') AND window_end
