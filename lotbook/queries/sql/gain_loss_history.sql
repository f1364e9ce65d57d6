WITH bars AS (SELECT ticker AS bar_ticker, date, open_price AS open, close_price AS close FROM ${stage_prices}),
index_bars AS (FROM bars WHERE bar_ticker = 'CSPX.AS'),
lot_days AS (
    SELECT *,
           (SELECT open FROM index_bars WHERE index_bars.date = buy_date) AS index_open,
           (SELECT close FROM index_bars WHERE index_bars.date = bars.date) AS index_close
    FROM ${lots_with_ticker}
    LEFT JOIN bars ON bar_ticker = ticker AND date BETWEEN buy_date AND coalesce(close_date, DATE '2024-06-29')
)
SELECT id, holder, account, ticker, shares, buy_date, buy_price,
       shares * buy_price AS cost_basis, close_date, close_price,
       coalesce(close, close_price) AS last_price,
       coalesce(date, close_date) AS last_date,
       shares * last_price AS market_value,
       market_value - cost_basis AS gain_loss,
       cost_basis / nullif(index_open, 0) * index_close AS benchmark_market_value,
       benchmark_market_value - cost_basis AS benchmark_gain_loss,
       close_price IS NULL AS is_open_position,
       last_edited AS position_last_edited
FROM lot_days
