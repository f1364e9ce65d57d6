-- Every checked row once per rule, with whether it breaks that rule. One blank row keeps rules without rows.
WITH lots AS (SELECT *, true AS is_row FROM ${position_gain_loss} UNION ALL BY NAME SELECT false AS is_row),
bars AS (SELECT *, true AS is_row FROM ${price_fact} UNION ALL BY NAME SELECT false AS is_row)
SELECT 'position_gain_loss' AS relation, rule, is_row, is_row AND broken AS failed,
       id, ticker, NULL::DATE AS date, close_price
FROM lots, LATERAL (VALUES
    ('not_null_id', id IS NULL),
    ('not_null_holder', holder IS NULL),
    ('not_null_account', account IS NULL),
    ('not_null_ticker', ticker IS NULL),
    ('not_null_shares', shares IS NULL),
    ('not_null_buy_date', buy_date IS NULL),
    ('not_null_buy_price', buy_price IS NULL),
    ('not_null_last_price', last_price IS NULL),
    ('not_null_last_date', last_date IS NULL),
    ('not_null_position_last_edited', position_last_edited IS NULL),
    ('close_not_before_buy', close_date < buy_date),
    ('close_price_not_negative', close_date IS NOT NULL AND close_price < 0)
) rules(rule, broken)
UNION ALL
SELECT 'price_fact', rule, is_row, is_row AND broken, NULL, ticker, date, close_price
FROM bars, LATERAL (VALUES
    ('not_null_ticker', ticker IS NULL),
    ('not_null_date', date IS NULL),
    ('not_null_close_price', close_price IS NULL)
) rules(rule, broken)
