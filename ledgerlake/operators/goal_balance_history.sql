-- Compounded monthly balance of Savings and Investment targets from stored items.
WITH i AS (
    SELECT g.household_id, it.description AS target, CAST(date_trunc('month', it.date) AS DATE) AS month, SUM(it.amount) AS c
    FROM goal_items it JOIN goals g ON it.goal_id = g.id
    WHERE it.description IN ('Savings', 'Investment')
    GROUP BY ALL
),
f AS (SELECT household_id, target, MIN(month) AS first FROM i GROUP BY ALL),
grid AS (
    SELECT f.household_id, f.target, f.first, CAST(m AS DATE) AS month
    FROM f, LATERAL (SELECT unnest(generate_series(f.first, DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)
),
x AS (
    SELECT grid.*, CAST(COALESCE(i.c, 0) AS DECIMAL(18,2)) AS contribution,
           1 + CASE grid.target WHEN 'Savings' THEN 0.03 ELSE 0.08 END / 12 AS r,
           CAST(date_diff('month', grid.first, grid.month) AS INTEGER) AS k
    FROM grid LEFT JOIN i USING (household_id, target, month)
)
SELECT household_id, target, month, contribution,
       pow(r, k + 1) * SUM(CAST(contribution AS DOUBLE) * pow(r, -k)) OVER (PARTITION BY household_id, target ORDER BY month) AS balance
FROM x
