SELECT ticker, date, close, previous_date, daily_return,
       close / first(close) OVER (PARTITION BY ticker ORDER BY date) AS growth,
       if(daily_return IS NULL, NULL, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, ticker))
           AS day_rank
FROM ${positive_closes}
