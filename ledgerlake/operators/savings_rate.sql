-- Savings rate per household and month over its span, with the trailing twelve-month rate.
WITH span AS (
    SELECT household_id, MIN(date_trunc('month', txn_date)) AS lo, MAX(date_trunc('month', txn_date)) AS hi
    FROM ledger WHERE txn_date IS NOT NULL GROUP BY household_id
),
months AS (
    SELECT household_id, CAST(m AS DATE) AS month
    FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)
),
sums AS (
    SELECT l.household_id, CAST(date_trunc('month', l.txn_date) AS DATE) AS month,
           SUM(l.amount) AS net, SUM(l.amount) FILTER (WHERE c.category_group = 'Revenue') AS rev
    FROM ledger l JOIN categories c ON l.category = c.category
    WHERE l.txn_date IS NOT NULL GROUP BY ALL
),
f AS (
    SELECT household_id, month, CAST(COALESCE(net, 0) AS DECIMAL(18,2)) AS net_income,
           CAST(COALESCE(rev, 0) AS DECIMAL(18,2)) AS revenue
    FROM months LEFT JOIN sums USING (household_id, month)
),
t AS (
    SELECT *, SUM(net_income) OVER w AS tn, SUM(revenue) OVER w AS tr
    FROM f WINDOW w AS (PARTITION BY household_id ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT household_id, month, net_income, revenue,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) END AS savings_rate,
       CASE WHEN tr = 0 THEN NULL ELSE CAST(tn AS DOUBLE) / CAST(tr AS DOUBLE) END AS trailing_savings_rate
FROM t
