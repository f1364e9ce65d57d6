WITH fetched AS (
    SELECT bar.*, 'one file' AS metafile_name, TIMESTAMP '2024-06-29 01:00:00' AS metafile_modified
    FROM ${provider_bars} bar SEMI JOIN ${price_repair_plan} request
      ON bar.ticker = request.ticker AND date BETWEEN coalesce(window_start, '-infinity') AND window_end
),
loaded AS (FROM raw_prices UNION ALL BY NAME FROM fetched),
rebuilt AS (WITH raw_prices AS (FROM loaded) FROM ${price_fact})
SELECT bar.ticker, bar.date, if(was.is_latest_price IS NULL, 'added', 'restated') AS action, bar.open_price,
       bar.high_price, bar.low_price, bar.close_price, bar.traded_volume, was.close_price AS previous_close
FROM rebuilt bar LEFT JOIN ${price_fact} was
  ON bar.ticker IS NOT DISTINCT FROM was.ticker AND bar.date IS NOT DISTINCT FROM was.date
WHERE (bar.open_price, bar.high_price, bar.low_price, bar.close_price, bar.traded_volume)
      IS DISTINCT FROM (was.open_price, was.high_price, was.low_price, was.close_price, was.traded_volume)
