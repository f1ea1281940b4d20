-- Goal items dated 2024-12-01 with readable labels.
SELECT i.id AS item_id, g.household_id, i.goal_id, g.description AS goal_description,
       COALESCE(i.category, 'Custom Goal') AS category_label,
       COALESCE(i.description, i.category, 'Custom Goal') AS description_label, i.amount
FROM goal_items i JOIN goals g ON g.id = i.goal_id
WHERE i.date = DATE '2024-12-01'
