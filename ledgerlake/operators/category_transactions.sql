-- December 2024 Groceries transactions, newest first.
SELECT id, household_id, card, txn_date, description, amount, category, memo
FROM ledger
WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND category = 'Groceries'
ORDER BY txn_date DESC, id DESC
