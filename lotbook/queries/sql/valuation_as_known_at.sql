WITH candidates AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker
        ORDER BY date DESC, metafile_modified DESC, metafile_name DESC, open DESC, high DESC, low DESC, close DESC
    ) AS place
    FROM ${price_rows}
    WHERE date <= '2023-12-29'
),
known AS (SELECT DISTINCT ON (ticker) * FROM candidates WHERE metafile_modified < '2024-01-01' ORDER BY place),
restated AS (FROM candidates WHERE place = 1)
SELECT id, ticker, known.date AS known_bar_date, known.close AS known_price, shares * known.close AS known_value,
       restated.date AS current_bar_date, restated.close AS current_price,
       shares * (restated.close - known.close) AS restatement
FROM ${lots_with_ticker} LEFT JOIN known USING (ticker) LEFT JOIN restated USING (ticker)
WHERE buy_date <= '2023-12-29' AND (close_date IS NULL OR close_date > '2023-12-29')
