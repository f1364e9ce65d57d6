WITH drifted AS (SELECT ticker FROM ${provider_drift} WHERE differing_days > 0)
SELECT ticker, 'gap' AS reason, gap_start AS window_start, gap_end AS window_end
FROM ${price_gaps} ANTI JOIN drifted USING (ticker)
UNION ALL
SELECT ticker, 'drift', NULL, DATE '2024-06-29' FROM drifted
