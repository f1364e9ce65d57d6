SELECT reply_id, ticker, body,
       CASE WHEN coalesce(trim(body), '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_an_array' END AS reason
FROM eod_payloads
WHERE reason IS NOT NULL
