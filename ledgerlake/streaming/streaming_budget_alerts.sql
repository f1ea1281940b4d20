-- The first row, by id, after which a household's monthly total in a category is above its current budget.
WITH current AS (
    SELECT household_id, category, budget
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY household_id, category ORDER BY set_at DESC, id DESC) AS rn FROM budgets) b
    WHERE rn = 1 AND category IN (SELECT category FROM categories) AND category NOT IN ('Salary', 'Rental income', 'Travel')
), running AS (
    SELECT l.household_id, l.category, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month, l.id, txn_date, c.budget,
        ABS(SUM(COALESCE(amount, 0)) OVER (
            PARTITION BY l.household_id, l.category, DATE_TRUNC('month', txn_date) ORDER BY l.id
        )) AS running_total
    FROM ledger l JOIN current c ON l.household_id = c.household_id AND l.category = c.category
    WHERE txn_date IS NOT NULL
)
SELECT household_id, category, month, id, txn_date, CAST(running_total AS DECIMAL(18,2)) AS running_total, budget
FROM running WHERE running_total > budget
QUALIFY ROW_NUMBER() OVER (PARTITION BY household_id, category, month ORDER BY id) = 1
