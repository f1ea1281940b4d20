-- Goal items dated in December 2024 with their goal's household.
SELECT i.id AS item_id, g.household_id, i.goal_id, i.category, i.description
FROM goal_items i LEFT JOIN goals g ON g.id = i.goal_id
WHERE i.date >= DATE '2024-12-01' AND i.date < DATE '2025-01-01'
