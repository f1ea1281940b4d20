-- Goals active in each month from January 2019 to December 2024.
SELECT g.id AS goal_id, CAST(m.month AS DATE) AS month, g.household_id, g.description, g.breakdown
FROM goals g,
     (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS month) m
WHERE g.effective_date <= m.month AND (g.terminal_date IS NULL OR m.month <= g.terminal_date)
