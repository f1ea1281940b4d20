-- Totals of known categories at three levels, for each month and (month NULL) the whole year.
WITH rows_ AS (
    SELECT household_id, YEAR(txn_date) AS year, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month, c.category_group, c.category, COALESCE(amount, 0) AS amount
    FROM ledger l JOIN categories c ON c.category = l.category
    WHERE txn_date IS NOT NULL
), both_ AS (
    SELECT * FROM rows_ UNION ALL SELECT household_id, year, NULL, category_group, category, amount FROM rows_
)
SELECT household_id, year, month, 'category' AS level, category_group, category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM both_ GROUP BY household_id, year, month, category_group, category
UNION ALL
SELECT household_id, year, month, 'group', category_group, NULL, CAST(SUM(amount) AS DECIMAL(18,2)) FROM both_ GROUP BY household_id, year, month, category_group
UNION ALL
SELECT household_id, year, month, 'all', NULL, NULL, CAST(SUM(amount) AS DECIMAL(18,2)) FROM both_ GROUP BY household_id, year, month
