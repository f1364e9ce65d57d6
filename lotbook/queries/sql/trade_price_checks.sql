WITH trades AS (
    SELECT id, unnest(['buy', 'sell']) AS side, ticker, unnest([buy_date, close_date]) AS trade_date,
           unnest([buy_price, close_price]) AS trade_price
    FROM ${lots_with_ticker}
)
SELECT trades.*, date AS bar_date, low_price AS low, high_price AS high,
       CASE WHEN date IS NULL THEN 'no_bar' WHEN trade_price < 0.9 * low THEN 'below_range'
            WHEN trade_price > 1.1 * high THEN 'above_range' END AS problem
FROM trades
LEFT JOIN (FROM ${stage_prices} WHERE low_price IS NOT NULL AND high_price IS NOT NULL) bar
    ON bar.ticker = trades.ticker AND date BETWEEN trade_date - 5 AND trade_date
WHERE trade_date IS NOT NULL AND trade_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, side ORDER BY date DESC) = 1 AND problem IS NOT NULL
