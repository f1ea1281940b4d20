-- Recurring charges (one expense of a description in a month, in at least three months) whose price changed month to month.
WITH m AS (
    SELECT household_id, description, CAST(date_trunc('month', txn_date) AS DATE) AS month,
           COUNT(*) AS n, MAX(ABS(amount)) AS price
    FROM ledger WHERE amount < 0 AND txn_date IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL HAVING COUNT(*) = 1
),
s AS (
    SELECT m.* FROM m JOIN (SELECT household_id, description FROM m GROUP BY ALL HAVING COUNT(*) >= 3) k
    USING (household_id, description)
),
l AS (
    SELECT *, LAG(month) OVER w AS prev_month, LAG(price) OVER w AS prev_price
    FROM s WINDOW w AS (PARTITION BY household_id, description ORDER BY month)
)
SELECT household_id, description, month, CAST(prev_price AS DECIMAL(10,2)) AS old_price, CAST(price AS DECIMAL(10,2)) AS new_price
FROM l WHERE prev_month = CAST(month - INTERVAL 1 MONTH AS DATE) AND prev_price <> price
