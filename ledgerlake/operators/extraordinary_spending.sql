-- One-off December 2024 rows, large for their category and overall, never recurring.
WITH m AS (
    SELECT * FROM ledger WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01'
),
p85 AS (
    SELECT household_id, category,
           CAST(FLOOR(quantile_cont(CAST(ABS(amount) * 100 AS BIGINT), 0.85) + 0.525) / 100 AS DECIMAL(18,2)) AS p85
    FROM m WHERE category IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
p90 AS (
    SELECT household_id,
           CAST(FLOOR(quantile_cont(CAST(ABS(amount) * 100 AS BIGINT), 0.90) + 0.525) / 100 AS DECIMAL(18,2)) AS p90
    FROM m
    WHERE category IS NOT NULL AND amount IS NOT NULL
      AND category NOT IN ('Rental income', 'Salary', 'Monthly fixed cost', 'Monthly property expense')
    GROUP BY ALL
)
SELECT m.household_id, m.id, m.category, m.txn_date, m.description, ABS(m.amount) AS abs_amount, p90.p90
FROM m JOIN p85 USING (household_id, category) JOIN p90 USING (household_id)
WHERE m.category IN (SELECT category FROM categories)
  AND m.category NOT IN ('Rental income', 'Salary', 'Monthly fixed cost', 'Monthly property expense')
  AND ABS(m.amount) > p85.p85 AND ABS(m.amount) >= p90.p90
  AND NOT EXISTS (
      SELECT 1 FROM ledger o
      WHERE o.household_id = m.household_id AND o.description = m.description
        AND ABS(o.amount) = ABS(m.amount) AND o.txn_date IS NOT NULL AND o.txn_date <> m.txn_date)
