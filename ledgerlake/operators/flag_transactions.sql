-- Status of each flag request in request order.
WITH r AS (
    SELECT e.request_id, e.transaction_id, e.requested_at,
           e.transaction_id IN (SELECT id FROM ledger) AS known,
           e.transaction_id IN (SELECT transaction_id FROM flags) AS flagged
    FROM edit_requests e WHERE e.action = 'flag'
),
s AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id, known AND NOT flagged ORDER BY request_id) AS rn FROM r
)
SELECT request_id, transaction_id,
       CASE WHEN NOT COALESCE(known, false) THEN 'unknown'
            WHEN flagged OR rn > 1 THEN 'already flagged' ELSE 'flagged' END AS status,
       CASE WHEN COALESCE(known, false) AND NOT flagged AND rn = 1 THEN requested_at END AS created_at
FROM s
