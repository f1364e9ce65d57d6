SELECT * EXCLUDE (reply_id) FROM ${wide_quotes_to_bars} WHERE NOT contains(ticker, '.AS')
UNION ALL
SELECT * EXCLUDE (reply_id) FROM ${eod_payloads_to_bars} WHERE contains(ticker, '.AS')
