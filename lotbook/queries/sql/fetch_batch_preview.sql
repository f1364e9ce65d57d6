WITH days AS (
    SELECT DISTINCT ON (ticker, date) *
    FROM ${provider_bars} ORDER BY open DESC, high DESC, low DESC, close DESC, volume DESC
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY ticker, date))::INT AS place, days.*
FROM ${fetch_plan} JOIN days USING (ticker)
WHERE date BETWEEN coalesce(window_start, '-infinity') AND window_end
QUALIFY place <= 5
