-- Accumulation up to 2024-12-01 and latest item per household target of the goals active then.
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
