-- Adjustment rows dated day 1 of the requested month.
SELECT request_id, household_id, CAST(date_trunc('month', month) AS DATE) AS txn_date, description, category,
       amount, CAST(NULL AS VARCHAR) AS card, CAST(NULL AS VARCHAR) AS type, CAST(NULL AS VARCHAR) AS memo
FROM edit_requests
WHERE action = 'adjust' AND household_id IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
