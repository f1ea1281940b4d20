-- Month-over-month change of each used known category's signed total.
WITH span AS (
    SELECT household_id, MIN(date_trunc('month', txn_date)) AS lo, MAX(date_trunc('month', txn_date)) AS hi
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY household_id
),
months AS (
    SELECT household_id, CAST(m AS DATE) AS month
    FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
),
used AS (
    SELECT DISTINCT household_id, category FROM ledger WHERE category IN (SELECT category FROM categories)
),
sums AS (
    SELECT household_id, category, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount) AS s
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT m.household_id, u.category, m.month, CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) AS total
    FROM months m JOIN used u USING (household_id)
    LEFT JOIN sums s ON s.household_id = m.household_id AND s.category = u.category AND s.month = m.month
)
SELECT household_id, category, month, total,
       LAG(total) OVER (PARTITION BY household_id, category ORDER BY month) AS previous,
       CAST(total - LAG(total) OVER (PARTITION BY household_id, category ORDER BY month) AS DECIMAL(18,2)) AS change
FROM grid
