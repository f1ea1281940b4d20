-- abs(signed total) of every known category in December 2024 per household, 0 without rows.
WITH known AS (SELECT DISTINCT category, category_group FROM categories),
s AS (
    SELECT household_id, category, ABS(SUM(amount)) AS s FROM ledger
    WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' GROUP BY ALL
)
SELECT h.household_id, k.category, k.category_group, CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) AS specified_month_sum
FROM (SELECT DISTINCT household_id FROM ledger) h CROSS JOIN known k
LEFT JOIN s ON s.household_id = h.household_id AND s.category = k.category
