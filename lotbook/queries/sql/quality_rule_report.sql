SELECT relation, rule, count(*) FILTER (is_row) AS checked_rows, count(*) FILTER (failed) AS failing_rows,
       failing_rows = 0 AS passed
FROM ${rule_verdicts}
GROUP BY relation, rule
