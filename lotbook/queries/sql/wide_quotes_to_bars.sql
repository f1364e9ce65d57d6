SELECT reply_id, q.ticker, date::DATE AS date, q.open, q.high, q.low, q.close, round(q.volume)::BIGINT AS volume
FROM (SELECT reply_id, date, unnest(quotes) AS q FROM wide_quotes)
WHERE q.ticker IS NOT NULL
  AND NOT (isnan(q.open) OR isnan(q.high) OR isnan(q.low) OR isnan(q.close) OR isnan(q.volume))
