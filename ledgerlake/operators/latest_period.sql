-- Latest transaction date and its month per household.
SELECT household_id, MAX(txn_date) AS latest_date, CAST(date_trunc('month', MAX(txn_date)) AS DATE) AS latest_month
FROM ledger GROUP BY household_id
