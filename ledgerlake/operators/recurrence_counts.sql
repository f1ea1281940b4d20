-- For each December 2024 row, the household's rows with equal description and size on another date.
SELECT r.id, r.household_id, r.description, ABS(r.amount) AS abs_amount,
       CAST((SELECT COUNT(*) FROM ledger o
             WHERE o.household_id = r.household_id AND o.description = r.description
               AND ABS(o.amount) = ABS(r.amount) AND o.txn_date IS NOT NULL
               AND o.txn_date <> r.txn_date) AS BIGINT) AS recurrences
FROM ledger r
WHERE r.txn_date >= DATE '2024-12-01' AND r.txn_date < DATE '2025-01-01'
