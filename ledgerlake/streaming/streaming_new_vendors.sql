-- First row (smallest id) of each household's description.
SELECT household_id, description, id AS first_id, txn_date, amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY household_id, description ORDER BY id) AS rn
    FROM ledger WHERE description IS NOT NULL)
WHERE rn = 1
