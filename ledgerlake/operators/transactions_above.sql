-- December 2024 rows strictly above their category's P85.
WITH m AS (SELECT * FROM ledger WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND category IS NOT NULL),
p AS (
    SELECT household_id, category,
           CAST(FLOOR(quantile_cont(CAST(ABS(amount) * 100 AS BIGINT), 0.85) + 0.525) / 100 AS DECIMAL(18,2)) AS threshold
    FROM m GROUP BY ALL
)
SELECT m.id, m.household_id, m.category, m.txn_date, m.description, ABS(m.amount) AS abs_amount, p.threshold
FROM m JOIN p USING (household_id, category) WHERE ABS(m.amount) > p.threshold
