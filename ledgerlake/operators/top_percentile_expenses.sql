-- The period's expenses with percent rank (amount descending) of at least 0.95, per household.
WITH m AS (
    SELECT *, percent_rank() OVER (PARTITION BY household_id ORDER BY amount DESC) AS pr
    FROM ledger
    WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND amount < 0
      AND category IS NOT NULL
      AND category NOT IN ('Monthly fixed cost', 'Monthly property expense', 'Monthly mortgage expense')
)
SELECT household_id, id, description, ABS(amount) AS abs_amount, txn_date, category
FROM m WHERE pr >= 0.95
