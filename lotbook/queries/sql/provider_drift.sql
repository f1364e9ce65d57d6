WITH compared AS (
    SELECT ticker, date, offered / close AS ratio, abs(offered - close) > 0.001 * close AS differs
    FROM ${positive_closes}
    JOIN (SELECT ticker, date, max(close) AS offered FROM ${provider_bars} GROUP BY ALL) USING (ticker, date)
    WHERE offered > 0
)
SELECT ticker, count(*) AS compared_days, count(*) FILTER (differs) AS differing_days,
       min(date) FILTER (differs) AS first_differing_date, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM compared
GROUP BY ticker
