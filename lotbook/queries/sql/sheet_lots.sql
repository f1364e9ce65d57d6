WITH sheets AS (
    SELECT file_path, line_no, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS number, '^\d{4}-\d\d-\d\d$' AS day,
           [cells[list_position(header, name)] FOR name IN [
               'id', 'holder', 'account', 'sym', 'shares',
               'buy_date', 'buy_price', 'close_price', 'close_date', 'last_edited'
           ]] AS cell
    FROM ${csv_records}
    WHERE starts_with(file_path, 'positions/')
)
SELECT file_path, line_no, try_cast(regexp_extract(trim(cell[1]), '^[+-]?\d+$') AS BIGINT) AS id,
       cell[2] AS holder, cell[3] AS account, cell[4] AS sym,
       try_cast(regexp_extract(trim(cell[5]), number) AS DOUBLE) AS shares,
       try_cast(regexp_extract(trim(cell[6]), day) AS DATE) AS buy_date,
       try_cast(regexp_extract(trim(cell[7]), number) AS DOUBLE) AS buy_price,
       try_cast(regexp_extract(trim(cell[8]), number) AS DOUBLE) AS close_price,
       try_cast(regexp_extract(trim(cell[9]), day) AS DATE) AS close_date,
       try_cast(regexp_extract(trim(cell[10]), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') || '+00' AS TIMESTAMPTZ)
           AS last_edited
FROM sheets
