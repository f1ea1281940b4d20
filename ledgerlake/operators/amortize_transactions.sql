-- Installments of the last amortize request per transaction, and refused requests.
WITH r AS (
    SELECT * FROM edit_requests e
    WHERE action = 'amortize'
      AND request_id = (SELECT MAX(request_id) FROM edit_requests x
                        WHERE x.action = 'amortize' AND x.transaction_id IS NOT DISTINCT FROM e.transaction_id)
),
j AS (
    SELECT r.request_id, r.transaction_id, r.months, r.household_id AS req_household, l.*,
           (r.months IS NULL OR r.months < 1 OR l.id IS NULL OR l.txn_date IS NULL OR l.amount IS NULL) AS refused
    FROM r LEFT JOIN ledger l ON l.id = r.transaction_id
)
SELECT request_id, transaction_id, CAST(k AS INTEGER) AS k, CAST(months AS INTEGER) AS n,
       CAST(txn_date + to_months(CAST(k - 1 AS INTEGER)) AS DATE) AS txn_date,
       CAST(ROUND(amount / months, 2) AS DECIMAL(10,2)) AS amount,
       household_id, category, false AS refused
FROM j, LATERAL (SELECT unnest(range(1, months + 1)) AS k)
WHERE NOT refused
UNION ALL
SELECT request_id, transaction_id, CAST(NULL AS INTEGER), CAST(months AS INTEGER), CAST(NULL AS DATE),
       CAST(NULL AS DECIMAL(10,2)), COALESCE(household_id, req_household), CAST(NULL AS VARCHAR), true
FROM j WHERE refused
