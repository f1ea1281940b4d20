-- Newest item per household target of the goals active on 2024-12-01.
WITH g AS (
    SELECT id, household_id FROM goals
    WHERE effective_date <= DATE '2024-12-01' AND (terminal_date IS NULL OR terminal_date >= DATE '2024-12-01')
),
i AS (
    SELECT g.household_id, it.*, ROW_NUMBER() OVER (PARTITION BY g.household_id, it.description ORDER BY it.date DESC, it.id DESC) AS rn
    FROM goal_items it JOIN g ON it.goal_id = g.id
)
SELECT household_id, description AS target, id AS item_id, date, amount AS latest_amount FROM i WHERE rn = 1
