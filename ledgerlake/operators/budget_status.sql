-- December 2024 category totals against current budgets, phrased.
WITH s AS (
    SELECT household_id, category, ABS(SUM(amount)) AS s FROM ledger
    WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' GROUP BY ALL
),
b AS (
    SELECT household_id, category, budget,
           ROW_NUMBER() OVER (PARTITION BY household_id, category ORDER BY set_at DESC, id DESC) AS rn
    FROM budgets WHERE category NOT IN ('Salary', 'Rental income', 'Travel')
),
j AS (
    SELECT h.household_id, k.category, CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) AS specified_month_sum, b.budget
    FROM (SELECT DISTINCT household_id FROM ledger) h CROSS JOIN (SELECT DISTINCT category FROM categories) k
    LEFT JOIN s ON s.household_id = h.household_id AND s.category = k.category
    LEFT JOIN b ON b.household_id = h.household_id AND b.category = k.category AND b.rn = 1
)
SELECT household_id, category, specified_month_sum, budget,
       CASE WHEN budget IS NULL THEN ''
            WHEN specified_month_sum < budget THEN 'Under budget by $' || CAST(ROUND(ABS(specified_month_sum - budget)) AS BIGINT)
            WHEN specified_month_sum > budget THEN 'Over budget by $' || CAST(ROUND(ABS(specified_month_sum - budget)) AS BIGINT)
            ELSE 'On budget' END AS budget_status
FROM j
