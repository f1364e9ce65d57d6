SELECT date_trunc('month', date)::DATE AS month, coalesce(nullif(sector, ''), 'Unclassified') AS sector,
       count(*) AS lot_days, coalesce(sum(move) FILTER (move > 0), 0) AS gains,
       coalesce(sum(move) FILTER (move < 0), 0) AS losses
FROM (SELECT *, shares * (close - previous_close) AS move FROM ${lot_spans} WHERE shares IS NOT NULL)
LEFT JOIN company_info USING (ticker)
GROUP BY 1, 2
