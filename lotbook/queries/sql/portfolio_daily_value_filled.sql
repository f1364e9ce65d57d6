WITH weekdays AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2023-01-02', DATE '2024-06-28', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) <= 5
),
held AS (
    FROM ${lots_with_ticker} JOIN weekdays ON day BETWEEN buy_date AND coalesce(close_date, 'infinity')
    WHERE holder IS NOT NULL AND shares > 0
)
SELECT holder, day AS date, count(*) AS lots, count(*) - count(close) AS unpriced_lots,
       count(*) FILTER (bar.date < day) AS carried_lots, sum(shares * close) AS market_value
FROM held ASOF LEFT JOIN ${positive_closes} bar ON bar.ticker = held.ticker AND day >= bar.date
GROUP BY holder, day
