-- Net income per household and month over each household's ledger span.
WITH span AS (
    SELECT household_id, MIN(date_trunc('month', txn_date)) AS lo, MAX(date_trunc('month', txn_date)) AS hi
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY household_id
),
months AS (
    SELECT household_id, CAST(m AS DATE) AS month
    FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
),
sums AS (
    SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount) AS s
    FROM ledger WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT household_id, month, CAST(COALESCE(s, 0) AS DECIMAL(18,2)) AS net_income
FROM months LEFT JOIN sums USING (household_id, month)
