WITH bought AS (
    SELECT ticker, count(*) AS lots, sum(shares) AS shares_bought
    FROM ${stage_positions}
    WHERE buy_date BETWEEN '2023-01-01' AND '2024-06-29'
    GROUP BY ticker
)
SELECT bought.*, sum(bar.traded_volume)::BIGINT AS traded_volume,
       shares_bought / nullif(sum(bar.traded_volume), 0) * 100 AS volume_pct
FROM bought LEFT JOIN ${price_fact} bar ON bar.ticker = bought.ticker AND date BETWEEN '2023-01-01' AND '2024-06-29'
GROUP BY bought.ticker, lots, shares_bought
