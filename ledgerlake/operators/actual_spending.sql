-- Signed total per stored category (NULL its own group) for December 2024.
SELECT household_id, category, CAST(SUM(amount) AS DECIMAL(18,2)) AS actual_amount
FROM ledger WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01'
GROUP BY ALL
