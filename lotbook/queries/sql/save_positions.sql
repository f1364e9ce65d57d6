WITH verdict AS (SELECT count(id) = count(DISTINCT id) FROM edited_positions)
SELECT edit.* EXCLUDE (row_no, last_edited),
       if(id IN (SELECT id FROM ${position_edit_diff}), TIMESTAMPTZ '2024-06-29 01:00:00+00', stored.last_edited)
           AS last_edited
FROM ${numbered_edit} edit LEFT JOIN raw_positions AS stored USING (id)
WHERE (FROM verdict)
UNION ALL
FROM ${lot_rows} WHERE NOT (FROM verdict)
