-- Expense total per household, month and normalized merchant, with its share of the month.
WITH r AS (
    SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
           trim(regexp_replace(regexp_replace(lower(description), '[^\p{L}]+', ' ', 'g'), '\s+', ' ', 'g')) AS merchant,
           amount
    FROM ledger WHERE amount < 0 AND txn_date IS NOT NULL AND description IS NOT NULL
),
p AS (SELECT household_id, month, merchant, CAST(-SUM(amount) AS DECIMAL(18,2)) AS spent, COUNT(*) AS rows FROM r GROUP BY ALL)
SELECT household_id, month, merchant, spent, rows,
       CAST(spent AS DOUBLE) / CAST(SUM(spent) OVER (PARTITION BY household_id, month) AS DOUBLE) AS share
FROM p
