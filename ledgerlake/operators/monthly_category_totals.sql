-- Signed total per household, month and known category; a zero placeholder row for unused categories.
WITH known AS (SELECT DISTINCT category, category_group FROM categories),
t AS (
    SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
           CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS monthly_total
    FROM ledger WHERE txn_date IS NOT NULL AND category IN (SELECT category FROM known) GROUP BY ALL
),
grid AS (SELECT h.household_id, k.category FROM (SELECT DISTINCT household_id FROM ledger) h, known k)
SELECT t.household_id, t.month, t.category, k.category_group, t.monthly_total FROM t JOIN known k USING (category)
UNION ALL
SELECT g.household_id, CAST(NULL AS DATE), g.category, k.category_group, CAST(0 AS DECIMAL(18,2))
FROM grid g JOIN known k USING (category)
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.household_id = g.household_id AND t.category = g.category)
