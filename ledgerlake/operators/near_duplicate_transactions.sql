-- Rows equal to another of the household up to description case and spacing, or card.
WITH r AS (
    SELECT id, household_id, txn_date, amount,
           lower(trim(regexp_replace(description, '\s+', ' ', 'g'))) AS norm
    FROM ledger WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND description IS NOT NULL
),
g AS (
    SELECT *, COUNT(*) OVER (PARTITION BY household_id, txn_date, amount, norm) AS group_size,
              MIN(id) OVER (PARTITION BY household_id, txn_date, amount, norm) AS first_id
    FROM r
)
SELECT id, household_id, txn_date, amount, CAST(group_size AS BIGINT) AS group_size, first_id FROM g WHERE group_size >= 2
