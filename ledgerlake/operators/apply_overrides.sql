-- Household answers attached to every card and bank line by exact description.
WITH o AS (SELECT household_id, description, MAX(category) AS answer FROM overrides GROUP BY ALL),
lines AS (
    SELECT 'card' AS source, source_path, line_no, household_id, description FROM card_lines
    UNION ALL
    SELECT 'bank', source_path, line_no, household_id, description FROM bank_lines
)
SELECT l.source, l.source_path, l.line_no, l.household_id,
       CASE WHEN o.answer = 'EXCLUDE' THEN NULL ELSE o.answer END AS override_category,
       COALESCE(o.answer = 'EXCLUDE', false) AS excluded
FROM lines l LEFT JOIN o ON o.household_id = l.household_id AND o.description = l.description
