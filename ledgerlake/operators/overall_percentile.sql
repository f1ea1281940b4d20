-- P90 of transaction size over December 2024's non-routine rows per household.
SELECT household_id,
       CAST(FLOOR(quantile_cont(CAST(ABS(amount) * 100 AS BIGINT), 0.90) + 0.525) / 100 AS DECIMAL(18,2)) AS p90
FROM ledger
WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND category IS NOT NULL
  AND category NOT IN ('Rental income', 'Salary', 'Monthly fixed cost', 'Monthly property expense')
GROUP BY household_id
