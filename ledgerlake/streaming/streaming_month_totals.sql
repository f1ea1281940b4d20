-- Signed total and row count per household, month and stored category, over dated rows.
SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total, COUNT(*) AS rows
FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL
