-- Charges of the same description and size found in at least three calendar months.
SELECT household_id, description, ABS(amount) AS abs_amount,
       CAST(COUNT(DISTINCT date_trunc('month', txn_date)) AS BIGINT) AS months,
       CAST(COUNT(*) AS BIGINT) AS occurrences, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date
FROM ledger
WHERE amount < 0 AND description IS NOT NULL AND txn_date IS NOT NULL
GROUP BY household_id, description, ABS(amount)
HAVING COUNT(DISTINCT date_trunc('month', txn_date)) >= 3
