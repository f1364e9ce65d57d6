WITH priced AS (SELECT DISTINCT ticker FROM ${price_rows} WHERE ticker IS NOT NULL),
unpriced AS (
    SELECT ticker AS sym, count(*) AS lots FROM ${lots_with_ticker} ANTI JOIN priced USING (ticker) GROUP BY 1
),
closest AS (
    SELECT sym, ticker, levenshtein(upper(trim(sym, ' ')), upper(trim(ticker, ' '))) AS edits
    FROM unpriced, priced
    WHERE edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY sym)
)
SELECT sym, lots, min(ticker) AS suggestion, min(edits)::INT AS distance, count(ticker) AS candidates
FROM unpriced LEFT JOIN closest USING (sym)
GROUP BY sym, lots
