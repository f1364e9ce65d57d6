WITH days AS (
    SELECT holder, date, count(*) AS lots, sum(shares * close) / sum(shares * previous_close) AS day_growth
    FROM ${lot_spans}
    WHERE holder IS NOT NULL AND shares > 0
    GROUP BY holder, date
)
SELECT *, total_growth / greatest(1, max(total_growth) OVER (PARTITION BY holder ORDER BY date)) AS peak_ratio
FROM (SELECT *, product(day_growth) OVER (PARTITION BY holder ORDER BY date) AS total_growth FROM days)
