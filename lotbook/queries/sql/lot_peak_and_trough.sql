WITH days AS (
    SELECT id, date, close, close / max(close) OVER (PARTITION BY id ORDER BY date) AS ratio
    FROM ${lots_with_ticker} JOIN ${positive_closes} USING (ticker)
    WHERE date BETWEEN buy_date AND coalesce(close_date, DATE '2024-06-29')
)
SELECT id, count(*) AS bars, first(date ORDER BY close DESC, date) AS peak_date, max(close) AS peak_close,
       first(date ORDER BY close, date) AS trough_date, min(close) AS trough_close, min(ratio) AS worst_ratio
FROM days
GROUP BY id
