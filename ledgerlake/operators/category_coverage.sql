-- Excluded, unknown and known rows per household and month, and the known share of amounts.
WITH r AS (
    SELECT l.household_id, CAST(date_trunc('month', l.txn_date) AS DATE) AS month, l.category, l.amount,
           (l.category IN (SELECT category FROM categories)) AS is_known
    FROM ledger l WHERE l.txn_date IS NOT NULL
)
SELECT household_id, month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS excluded,
       CAST(COUNT(*) FILTER (WHERE category IS NOT NULL AND NOT is_known) AS BIGINT) AS unknown,
       CAST(COUNT(*) FILTER (WHERE is_known) AS BIGINT) AS known,
       CASE WHEN COALESCE(SUM(ABS(amount)), 0) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(ABS(amount)) FILTER (WHERE is_known), 0) AS DOUBLE) / CAST(SUM(ABS(amount)) AS DOUBLE) END
           AS known_amount_share
FROM r GROUP BY household_id, month
