SELECT * EXCLUDE (metafile_name, metafile_modified),
       row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1 AS is_latest_price
FROM ${stage_prices}
