-- Amount and memo after the latest set_amount and set_memo request of each row.
WITH a AS (
    SELECT transaction_id AS id, (list(amount ORDER BY request_id DESC))[1] AS new_amount
    FROM edit_requests WHERE action = 'set_amount' GROUP BY transaction_id
),
m AS (
    SELECT transaction_id AS id, (list(memo ORDER BY request_id DESC))[1] AS new_memo
    FROM edit_requests WHERE action = 'set_memo' GROUP BY transaction_id
)
SELECT l.id, l.household_id,
       CAST(CASE WHEN a.id IS NOT NULL THEN a.new_amount ELSE l.amount END AS DECIMAL(10,2)) AS amount,
       CASE WHEN m.id IS NOT NULL THEN m.new_memo ELSE l.memo END AS memo
FROM ledger l LEFT JOIN a ON a.id = l.id LEFT JOIN m ON m.id = l.id
WHERE a.id IS NOT NULL OR m.id IS NOT NULL
