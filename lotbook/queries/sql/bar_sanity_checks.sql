WITH neighbours AS (
    SELECT ticker, date, lag(close, 2) OVER days AS a, lag(close) OVER days AS b, close AS c, lead(close) OVER days AS d
    FROM ${positive_closes}
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
),
verdicts AS (
    SELECT ticker, date, close_price AS close, unnest([
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'non_positive_price', NULL),
        if(traded_volume < 0, 'negative_volume', NULL),
        if(high_price < low_price, 'high_below_low', NULL),
        if(close_price < low_price OR close_price > high_price, 'close_outside_range', NULL),
        if((c >= 5 * b AND c >= 5 * d) OR (b >= 5 * c AND d >= 5 * c), 'spike', NULL),
        if(a + d > 0 AND (least(a, b) >= 1.8 * greatest(c, d) OR least(c, d) >= 1.8 * greatest(a, b)),
           'level_shift', NULL)
    ]) AS problem
    FROM ${stage_prices} LEFT JOIN neighbours USING (ticker, date)
    WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT ticker, date, problem, close FROM verdicts WHERE problem IS NOT NULL
