SELECT * FROM ${positive_closes} WHERE daily_return BETWEEN -0.4 AND 0.4
