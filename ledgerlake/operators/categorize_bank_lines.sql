-- Bank line categories: rule, else household answer, else unresolved.
WITH c AS (
    SELECT * FROM bank_lines
    WHERE NOT COALESCE(contains(lower(description), 'chase credit'), false) AND type IS DISTINCT FROM 'TRANSFER'
),
r AS (
    SELECT c.source_path, c.line_no, arg_min(r.category, r.priority) AS rule_category, MIN(r.priority) AS p
    FROM c JOIN rules r ON contains(lower(c.description), lower(r.keyword))
    GROUP BY c.source_path, c.line_no
),
o AS (SELECT DISTINCT household_id, description, category AS answer FROM overrides),
j AS (
    SELECT c.*, r.rule_category, r.p, o.answer
    FROM c LEFT JOIN r USING (source_path, line_no)
    LEFT JOIN o ON o.household_id = c.household_id AND o.description = c.description
)
SELECT source_path, line_no, household_id,
       CASE WHEN p IS NOT NULL THEN rule_category
            WHEN answer = 'EXCLUDE' THEN NULL
            ELSE answer END AS category,
       CASE WHEN p IS NOT NULL THEN ' Category assigned automatically via script'
            WHEN answer = 'EXCLUDE' THEN ''
            WHEN answer IS NOT NULL THEN ' Category assigned by user via script'
            ELSE '' END AS memo,
       (p IS NULL AND answer IS NULL) AS needs_answer
FROM j
