-- Signed subtotal per known category group for December 2024.
SELECT l.household_id, c.category_group, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS subtotal
FROM ledger l JOIN categories c ON l.category = c.category
WHERE l.txn_date >= DATE '2024-12-01' AND l.txn_date < DATE '2025-01-01'
GROUP BY ALL
