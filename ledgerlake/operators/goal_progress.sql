-- Goal progress for December 2024: accumulation, latest item, reduction, net and projection.
WITH g AS (
    SELECT id, household_id FROM goals
    WHERE effective_date <= DATE '2024-12-01' AND (terminal_date IS NULL OR terminal_date >= DATE '2024-12-01')
),
i AS (SELECT g.household_id, it.* FROM goal_items it JOIN g ON it.goal_id = g.id),
acc AS (
    SELECT household_id, description AS target,
           CAST(SUM(amount) FILTER (WHERE date <= DATE '2024-12-01') AS DECIMAL(18,2)) AS accumulation,
           CAST(arg_max(amount, (date, id)) AS DECIMAL(18,2)) AS latest_amount
    FROM i GROUP BY household_id, description
    HAVING COUNT(*) FILTER (WHERE date <= DATE '2024-12-01') > 0
),
spent AS (
    SELECT household_id, category AS target, SUM(amount) AS s FROM ledger
    WHERE txn_date >= DATE '2024-12-01' AND txn_date < DATE '2025-01-01' AND category IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT a.*, CASE a.target WHEN 'Savings' THEN 0.03 / 12 WHEN 'Investment' THEN 0.08 / 12 END AS i,
           CASE WHEN a.target IN ('Savings', 'Investment') THEN NULL ELSE CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) END AS reduction
    FROM acc a LEFT JOIN spent s USING (household_id, target)
)
SELECT household_id, target, accumulation, latest_amount, reduction,
       CAST(accumulation + reduction AS DECIMAL(18,2)) AS net,
       CASE WHEN i IS NULL THEN NULL ELSE CAST(latest_amount AS DOUBLE) * (1 + i) * (pow(1 + i, 120) - 1) / i END AS projection
FROM r
