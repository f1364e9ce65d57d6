WITH loaded AS (
    FROM raw_prices UNION ALL BY NAME SELECT * EXCLUDE (run_folder), 'one file' AS metafile_name FROM ${daily_batch}
),
refreshed AS (WITH raw_prices AS (FROM loaded) FROM ${position_gain_loss})
SELECT id, refreshed.holder, refreshed.ticker, refreshed.last_date, refreshed.last_price, refreshed.market_value,
       refreshed.gain_loss, earlier.last_date AS previous_date, earlier.market_value AS previous_market_value
FROM refreshed JOIN ${position_gain_loss} earlier USING (id)
