WITH documents AS (
    SELECT payload_id, json_extract_string(document, '$.fields[*]') AS fields,
           json_extract(document, '$.data[*]') AS entries
    FROM (SELECT payload_id, if(json_valid(body), body, NULL) AS document FROM listing_payloads)
    WHERE json_type(document, '$.fields') = 'ARRAY'
),
entries AS (
    SELECT payload_id, fields, generate_subscripts(entries, 1) AS row_no,
           json_extract_string(unnest(entries), '$[*]') AS cells
    FROM documents
)
SELECT payload_id, row_no,
       try_cast(regexp_extract(cells[list_position(fields, 'cik')], '^[+-]?[0-9]+(\.0*)?$') AS BIGINT) AS cik,
       cells[list_position(fields, 'name')] AS name,
       cells[list_position(fields, 'ticker')] AS ticker,
       cells[list_position(fields, 'exchange')] AS exchange
FROM entries
