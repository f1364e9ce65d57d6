WITH records AS (
    SELECT reply_id, ticker, unnest(json_extract(if(json_valid(body), body, NULL), '$[*]')) AS record FROM eod_payloads
),
objects AS (
    SELECT *, [if(json_type(record, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), record ->> key, NULL)::DOUBLE
               FOR key IN ['open', 'high', 'low', 'adjusted_close', 'volume']] AS numbers
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
SELECT reply_id, ticker, try_cast(regexp_extract(record ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       if(numbers[5] % 1 = 0, try_cast(record ->> 'volume' AS BIGINT), NULL) AS volume
FROM objects
