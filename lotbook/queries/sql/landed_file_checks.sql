WITH files AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
           string_split(replace(coalesce(max(line) FILTER (line_no = 1), ''), '"', ''), ',') AS header
    FROM landed_lines
    WHERE starts_with(file_path, 'csv_prices/') AND ends_with(file_path, '.csv')
    GROUP BY file_path
),
compared AS (
    SELECT *, [name FOR name IN ['ticker', 'date', 'open', 'high', 'low', 'close', 'volume']
               IF NOT list_contains(header, name)] AS missing
    FROM files
)
SELECT file_path, data_lines, data_lines > 0 AS not_empty,
       coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       data_lines > 0 AND len(missing) = 0 AS passed
FROM compared
