-- P85 of transaction size per household and category in December 2024, on cents, rounded half-up.
SELECT household_id, category,
       CAST(FLOOR(quantile_cont(CAST(ABS(amount) * 100 AS BIGINT), 0.85) + 0.525) / 100 AS DECIMAL(18,2)) AS p85
FROM ledger
WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND category IS NOT NULL
GROUP BY ALL
