WITH usual(size) AS (SELECT unnest([2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100])::DOUBLE),
splits AS (
    SELECT ticker, date, ratio
    FROM ${positive_closes}
    SEMI JOIN (FROM ${bar_sanity_checks} WHERE problem = 'level_shift') USING (ticker, date)
    JOIN (SELECT unnest([size, 1 / size]) AS ratio FROM usual) ON abs(previous_close / close / ratio - 1) <= 0.05
)
SELECT bar.ticker, bar.date, close, max(ratio) FILTER (splits.date = bar.date) AS split_ratio,
       close / coalesce(product(ratio) FILTER (splits.date > bar.date), 1) AS adjusted_close
FROM ${positive_closes} bar LEFT JOIN splits ON splits.ticker = bar.ticker
GROUP BY bar.ticker, bar.date, close
