-- Each lot with every two consecutive bars that it was held across.
FROM ${lots_with_ticker} JOIN ${positive_closes} USING (ticker)
WHERE buy_date <= previous_date AND (close_date IS NULL OR close_date >= date)
