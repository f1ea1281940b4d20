-- Flagged ledger rows with the flag time.
SELECT l.id, l.household_id, l.txn_date, l.description, l.amount, l.category, l.memo, f.created_at AS flagged_at
FROM ledger l JOIN flags f ON f.transaction_id = l.id
