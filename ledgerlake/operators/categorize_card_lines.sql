-- Card line categories: rule, specific issuer category, household answer, else unresolved.
WITH c AS (
    SELECT * FROM card_lines WHERE description IS DISTINCT FROM 'AUTOMATIC PAYMENT - THANK'
),
r AS (
    SELECT c.source_path, c.line_no, arg_min(r.category, r.priority) AS rule_category, MIN(r.priority) AS p
    FROM c JOIN rules r ON contains(lower(c.description), lower(r.keyword))
    GROUP BY c.source_path, c.line_no
),
o AS (SELECT DISTINCT household_id, description, category AS answer FROM overrides),
j AS (
    SELECT c.*, r.rule_category, r.p, o.answer, COALESCE(c.memo, '') AS m,
           (c.category IS NULL OR c.category = '' OR c.category IN ('Bills & Utilities', 'Professional Services', 'Personal')) AS vague
    FROM c LEFT JOIN r USING (source_path, line_no)
    LEFT JOIN o ON o.household_id = c.household_id AND o.description = c.description
)
SELECT source_path, line_no, household_id,
       CASE WHEN p IS NOT NULL THEN rule_category
            WHEN NOT vague THEN category
            WHEN answer = 'EXCLUDE' THEN NULL
            WHEN answer IS NOT NULL THEN answer
            ELSE NULLIF(category, '') END AS category,
       CASE WHEN p IS NOT NULL THEN m || ' Category updated via script from ' || COALESCE(category, 'None')
            WHEN NOT vague OR answer = 'EXCLUDE' THEN m
            WHEN answer IS NOT NULL THEN m || ' Category replaced by user via script from ' || COALESCE(category, 'None')
            ELSE m END AS memo,
       (p IS NULL AND vague AND answer IS NULL) AS needs_answer
FROM j
