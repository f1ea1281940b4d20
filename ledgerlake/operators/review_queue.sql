-- Descriptions of kept statement lines that neither a rule nor a household answer covers.
WITH card AS (
    SELECT household_id, description, category FROM card_lines
    WHERE description IS DISTINCT FROM 'AUTOMATIC PAYMENT - THANK'
),
bank AS (
    SELECT household_id, description FROM bank_lines
    WHERE NOT COALESCE(contains(lower(description), 'chase credit'), false) AND type IS DISTINCT FROM 'TRANSFER'
),
need AS (
    SELECT household_id, description FROM card c
    WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE contains(lower(c.description), lower(r.keyword)))
      AND (category IS NULL OR category = '' OR category IN ('Bills & Utilities', 'Professional Services', 'Personal'))
    UNION ALL
    SELECT household_id, description FROM bank b
    WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE contains(lower(b.description), lower(r.keyword)))
)
SELECT household_id, description, CAST(COUNT(*) AS BIGINT) AS lines
FROM need n
WHERE NOT EXISTS (SELECT 1 FROM overrides o WHERE o.household_id = n.household_id AND o.description = n.description)
GROUP BY household_id, description
