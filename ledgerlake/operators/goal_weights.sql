-- Each goal's breakdown unpacked into one row per non-zero target, with validity and unallocated share.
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
               SELECT 1 FROM e WHERE e.id = g.id AND e.t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           ) AS parses
    FROM g
),
stats AS (
    SELECT p.id, p.household_id, p.parses,
           COUNT(e.target) AS entries,
           COALESCE(SUM(CAST(e.v AS DOUBLE)) FILTER (WHERE e.t <> 'NULL'), 0) AS total,
           COUNT(*) FILTER (WHERE e.t = 'NULL') AS nulls,
           COUNT(*) FILTER (WHERE e.t <> 'NULL' AND CAST(e.v AS DOUBLE) < 0) AS negatives,
           COUNT(*) FILTER (WHERE TRY_CAST(e.v AS DOUBLE) <> 0) AS nonzero
    FROM parsed p LEFT JOIN e ON e.id = p.id
    GROUP BY p.id, p.household_id, p.parses
),
flags AS (
    SELECT id, household_id, parses, entries, nonzero,
           parses AND nulls = 0 AND negatives = 0 AND nonzero > 0 AND total <= 1 + 1e-9 AS valid,
           CASE WHEN parses THEN 1 - total END AS unallocated
    FROM stats
)
SELECT f.id AS goal_id, f.household_id, e.target, CASE WHEN e.t = 'NULL' THEN NULL ELSE CAST(e.v AS DOUBLE) END AS fraction,
       CASE WHEN e.target IN (SELECT category FROM categories) THEN e.target END AS category, f.valid, f.unallocated
FROM flags f JOIN e ON e.id = f.id
WHERE f.parses AND f.entries > 0 AND (e.t = 'NULL' OR CAST(e.v AS DOUBLE) <> 0)
UNION ALL
SELECT id, household_id, NULL, NULL, NULL, valid, unallocated FROM flags WHERE NOT parses OR nonzero = 0
