SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS trading_days,
       arg_min(open_price, date) AS open, max(high_price) AS high, min(low_price) AS low,
       arg_max(close_price, date) AS close, sum(traded_volume)::BIGINT AS volume
FROM ${stage_prices}, (VALUES ('week'), ('month')) grains(grain)
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
