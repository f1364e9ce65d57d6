SELECT id, holder, account, lot.ticker, shares, buy_date, buy_price,
       shares * buy_price AS cost_basis, close_date, lot.close_price,
       coalesce(lot.close_price, bar.close_price) AS last_price,
       coalesce(close_date, bar.date) AS last_date,
       shares * last_price AS market_value,
       market_value - cost_basis AS gain_loss,
       lot.close_price IS NULL AS is_open_position,
       last_edited AS position_last_edited
FROM ${lots_with_ticker} lot
LEFT JOIN (FROM ${price_fact} WHERE is_latest_price) bar USING (ticker)
