-- Each month's category total against the budget in force in that month.
WITH span AS (
    SELECT household_id, MIN(date_trunc('month', txn_date)) AS lo, MAX(date_trunc('month', txn_date)) AS hi
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY household_id
),
months AS (
    SELECT household_id, CAST(m AS DATE) AS month
    FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
),
b AS (
    SELECT * FROM budgets
    WHERE category IN (SELECT category FROM categories)
      AND category NOT IN ('Salary', 'Rental income', 'Travel')
),
in_force AS (
    SELECT m.household_id, m.month, b.category, b.budget,
           ROW_NUMBER() OVER (PARTITION BY m.household_id, m.month, b.category ORDER BY b.set_at DESC, b.id DESC) AS rn
    FROM months m JOIN b ON b.household_id = m.household_id AND b.set_at < m.month + INTERVAL 1 MONTH
),
sums AS (
    SELECT household_id, category, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount) AS s
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL
),
j AS (
    SELECT f.household_id, f.month, f.category, CAST(ABS(COALESCE(s.s, 0)) AS DECIMAL(18,2)) AS month_sum, f.budget
    FROM in_force f LEFT JOIN sums s USING (household_id, month, category)
    WHERE f.rn = 1
)
SELECT household_id, month, category, month_sum, budget,
       CASE WHEN month_sum < budget THEN 'Under budget by $' || CAST(ROUND(ABS(month_sum - budget)) AS BIGINT)
            WHEN month_sum > budget THEN 'Over budget by $' || CAST(ROUND(ABS(month_sum - budget)) AS BIGINT)
            ELSE 'On budget' END AS budget_status
FROM j
