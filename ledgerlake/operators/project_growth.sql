-- Ten-year projection of the latest Savings and Investment contributions.
WITH acc AS (
WITH g AS (
    SELECT id, household_id FROM goals
    WHERE effective_date <= DATE '2024-12-01' AND (terminal_date IS NULL OR terminal_date >= DATE '2024-12-01')
),
i AS (SELECT g.household_id, it.* FROM goal_items it JOIN g ON it.goal_id = g.id)
SELECT household_id, description AS target,
       CAST(SUM(amount) FILTER (WHERE date <= DATE '2024-12-01') AS DECIMAL(18,2)) AS accumulation,
       arg_max(amount, (date, id)) AS latest_amount
FROM i GROUP BY household_id, description
HAVING COUNT(*) FILTER (WHERE date <= DATE '2024-12-01') > 0

),
r AS (SELECT acc.*, CAST(CASE target WHEN 'Savings' THEN 0.03 ELSE 0.08 END AS DOUBLE) AS rate FROM acc WHERE target IN ('Savings', 'Investment'))
SELECT household_id, target, latest_amount, rate,
       CAST(latest_amount AS DOUBLE) * (1 + rate / 12) * (pow(1 + rate / 12, 120) - 1) / (rate / 12) AS projection
FROM r
