-- Each finished month's net income split over each valid goal's targets (today 2025-01-01).
WITH w AS (
WITH g AS (
    SELECT id, household_id, breakdown,
           COALESCE(json_valid(breakdown), false) AND json_type(breakdown) = 'OBJECT' AS is_object
    FROM goals
),
e AS (
    SELECT g.id, j.key AS target, j.type AS t, j.value AS v
    FROM g, LATERAL (SELECT * FROM json_each(g.breakdown)) j
    WHERE g.is_object
),
parsed AS (
    SELECT g.id, g.household_id,
           g.is_object AND NOT EXISTS (
               SELECT 1 FROM e WHERE e.id = g.id AND e.t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
           ) AS parses
    FROM g
),
stats AS (
    SELECT p.id, p.household_id, p.parses,
           COUNT(e.target) AS entries,
           COALESCE(SUM(CAST(e.v AS DOUBLE)) FILTER (WHERE e.t <> 'NULL'), 0) AS total,
           COUNT(*) FILTER (WHERE e.t = 'NULL') AS nulls,
           COUNT(*) FILTER (WHERE e.t <> 'NULL' AND CAST(e.v AS DOUBLE) < 0) AS negatives,
           COUNT(*) FILTER (WHERE e.t <> 'NULL' AND CAST(e.v AS DOUBLE) <> 0) AS nonzero
    FROM parsed p LEFT JOIN e ON e.id = p.id
    GROUP BY p.id, p.household_id, p.parses
),
flags AS (
    SELECT id, household_id, parses, entries,
           parses AND nulls = 0 AND negatives = 0 AND nonzero > 0 AND total <= 1 + 1e-9 AS valid,
           CASE WHEN parses THEN 1 - total END AS unallocated
    FROM stats
)
SELECT f.id AS goal_id, f.household_id, e.target, CASE WHEN e.t = 'NULL' THEN NULL ELSE CAST(e.v AS DOUBLE) END AS fraction,
       CASE WHEN e.target IN (SELECT category FROM categories) THEN e.target END AS category, f.valid, f.unallocated
FROM flags f JOIN e ON e.id = f.id
WHERE f.parses AND f.entries > 0 AND (e.t = 'NULL' OR CAST(e.v AS DOUBLE) <> 0)
UNION ALL
SELECT id, household_id, NULL, NULL, NULL, valid, unallocated FROM flags WHERE NOT parses OR entries = 0

),
valid AS (SELECT * FROM w WHERE valid AND target IS NOT NULL),
latest AS (SELECT household_id, CAST(date_trunc('month', MAX(txn_date)) AS DATE) AS latest_month FROM ledger GROUP BY household_id),
bounds AS (
    SELECT g.id AS goal_id, g.household_id,
           CASE WHEN g.effective_date = CAST(date_trunc('month', g.effective_date) AS DATE) THEN g.effective_date
                ELSE CAST(date_trunc('month', g.effective_date) + INTERVAL 1 MONTH AS DATE) END AS lo,
           LEAST(l.latest_month, DATE '2024-12-01',
                 COALESCE(CAST(date_trunc('month', g.terminal_date) AS DATE), DATE '9999-12-01')) AS hi
    FROM goals g JOIN latest l USING (household_id)
    WHERE g.id IN (SELECT goal_id FROM valid) AND g.effective_date IS NOT NULL
),
months AS (
    SELECT goal_id, household_id, CAST(m AS DATE) AS month
    FROM bounds, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
    WHERE lo <= hi
),
net AS (
    SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount) AS net
    FROM ledger WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
alloc AS (
    SELECT m.goal_id, v.target AS description, v.category, m.month AS date,
           CAST(ROUND(CAST(COALESCE(n.net, 0) AS DECIMAL(18,2)) * CAST(v.fraction AS DECIMAL(18,16)), 2) AS DECIMAL(18,2)) AS amount
    FROM months m JOIN valid v USING (goal_id)
    LEFT JOIN net n ON n.household_id = m.household_id AND n.month = m.month
)
SELECT * FROM alloc
