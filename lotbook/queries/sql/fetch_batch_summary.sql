SELECT run_id, count(DISTINCT request.ticker) AS ticker_count, count(date) AS bar_count,
       min(date) AS first_date, max(date) AS last_date, count(date) > 0 AS passed
FROM ${fetch_plan} request
LEFT JOIN ${provider_bars} bar
    ON bar.ticker = request.ticker AND date BETWEEN coalesce(window_start, '-infinity') AND window_end
WHERE mode IN ('dates', 'period')
GROUP BY run_id
