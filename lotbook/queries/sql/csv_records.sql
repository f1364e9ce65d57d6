-- Each non-empty line after the first of a landed CSV file, as cells beside the file's header.
WITH lines AS (
    SELECT *, [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM landed_lines
    WHERE ends_with(file_path, '.csv')
)
SELECT file_path, record.line_no, record.cells, first_line.cells AS header
FROM (FROM lines WHERE line_no > 1 AND line <> '') record
LEFT JOIN (FROM lines WHERE line_no = 1) first_line USING (file_path)
