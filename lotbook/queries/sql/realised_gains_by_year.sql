SELECT holder, year(close_date)::INT AS sale_year, if(close_date - buy_date > 365, 'long', 'short') AS term,
       count(*) AS lots, sum(shares * close_price) AS proceeds, sum(shares * buy_price) AS cost_basis,
       coalesce(sum(gain) FILTER (gain > 0), 0) AS gains, coalesce(sum(gain) FILTER (gain < 0), 0) AS losses,
       avg(close_date - buy_date) AS mean_days_held
FROM (SELECT *, shares * close_price - shares * buy_price AS gain FROM ${lot_rows})
WHERE gain IS NOT NULL AND close_date >= buy_date
GROUP BY 1, 2, 3
