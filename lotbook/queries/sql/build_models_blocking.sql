WITH broken AS (SELECT 'entity.' || relation AS checked FROM ${quality_rule_report} WHERE NOT passed),
built AS (
    SELECT *, (SELECT count(*) FROM broken WHERE checked = relation) AS own_broken,
           relation LIKE '%gain_loss%' AND 'entity.price_fact' IN (FROM broken) AS skipped
    FROM ${build_models}
)
SELECT relation, CASE WHEN skipped THEN 'skipped' WHEN own_broken > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, own_broken) AS broken_rules
FROM built
