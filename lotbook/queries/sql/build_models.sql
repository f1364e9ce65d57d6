WITH measured(relation, kind, row_count, control_total) AS (
    SELECT 'seed.delisted', 'table', count(*), NULL::DOUBLE FROM delisted
    UNION ALL SELECT 'staging.stage_prices', 'view', count(*), sum(close_price) FROM ${stage_prices}
    UNION ALL SELECT 'staging.stage_positions', 'view', count(*), sum(shares) FROM ${stage_positions}
    UNION ALL SELECT 'entity.price_fact', 'table', count(*), sum(close_price) FROM ${price_fact}
    UNION ALL SELECT 'entity.position_gain_loss', 'table', count(*), sum(market_value) FROM ${position_gain_loss}
    UNION ALL SELECT 'entity.gain_loss_history', 'table', count(*), sum(market_value) FROM ${gain_loss_history}
),
failures AS (SELECT 'entity.' || relation AS checked, sum(failing_rows) AS total FROM ${quality_rule_report} GROUP BY 1)
SELECT measured.*, coalesce(total, 0)::BIGINT AS rule_failures
FROM measured LEFT JOIN failures ON checked = relation
