SELECT id, holder, account, sym AS ticker, shares, buy_date, buy_price, close_date, close_price, last_edited
FROM ${lot_rows}
WHERE sym NOT IN (SELECT delisted_tickers FROM delisted)
