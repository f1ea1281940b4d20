-- History statistics of absolute monthly category totals per household and category.
WITH ms AS (
WITH known AS (
    SELECT DISTINCT category, category_group FROM categories
),
monthly AS (
    SELECT household_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
           COALESCE(SUM(amount), 0) AS total
    FROM ledger
    WHERE txn_date IS NOT NULL AND category IN (SELECT category FROM known)
    GROUP BY household_id, month, category
),
grid AS (
    SELECT h.household_id, k.category, k.category_group
    FROM (SELECT DISTINCT household_id FROM ledger) h, known k
),
per_month AS (
    SELECT g.household_id, g.category, g.category_group, m.month,
           CAST(ROUND(ABS(COALESCE(m.total, 0)) * 100) AS BIGINT) AS x
    FROM grid g LEFT JOIN monthly m USING (household_id, category)
),
stats AS (
    SELECT household_id, category, category_group,
           FLOOR(quantile_cont(x, 0.5) + 0.525) AS p50c,
           FLOOR(quantile_cont(x, 0.85) + 0.525) AS p85c,
           (2 * SUM(x) + COUNT(*)) // (2 * COUNT(*)) AS avgc,
           ROUND(stddev_pop(x)) AS sdc,
           COUNT(*) FILTER (WHERE x <> 0) AS months_with_spending
    FROM per_month
    GROUP BY household_id, category, category_group
),
period_sum AS (
    SELECT household_id, category, ABS(total) AS s
    FROM monthly WHERE month = DATE '2024-12-01'
),
newest AS (
    SELECT household_id, category, budget,
           ROW_NUMBER() OVER (PARTITION BY household_id, category ORDER BY set_at DESC, id DESC) AS rn
    FROM budgets
    WHERE category NOT IN ('Salary', 'Rental income', 'Travel')
),
joined AS (
    SELECT s.household_id, s.category, s.category_group,
           CAST(s.p50c / 100 AS DECIMAL(18,2)) AS p50_monthly_sum,
           CAST(s.p85c / 100 AS DECIMAL(18,2)) AS p85_monthly_sum,
           CAST(s.avgc AS DECIMAL(18,0)) / 100 AS avg_monthly_sum,
           CAST(s.sdc / 100 AS DECIMAL(18,2)) AS stddev_monthly_sum,
           s.months_with_spending,
           CAST(COALESCE(p.s, 0) AS DECIMAL(18,2)) AS specified_month_sum,
           n.budget
    FROM stats s
    LEFT JOIN period_sum p USING (household_id, category)
    LEFT JOIN (SELECT * FROM newest WHERE rn = 1) n USING (household_id, category)
)
SELECT household_id, DATE '2024-12-01' AS month, category, category_group,
       p50_monthly_sum, p85_monthly_sum, CAST(avg_monthly_sum AS DECIMAL(18,2)) AS avg_monthly_sum,
       stddev_monthly_sum, CAST(months_with_spending AS BIGINT) AS months_with_spending,
       CASE WHEN avg_monthly_sum = 0 THEN NULL
            ELSE CAST((2 * CAST(stddev_monthly_sum * 100 AS BIGINT) * 10000 + CAST(avg_monthly_sum * 100 AS BIGINT))
                      // (2 * CAST(avg_monthly_sum * 100 AS BIGINT)) AS DOUBLE) / 100 END
           AS avg_percent_variance,
       specified_month_sum,
       CAST(budget AS INTEGER) AS budget,
       CASE WHEN budget IS NULL THEN ''
            WHEN specified_month_sum < budget
                THEN 'Under budget by $' || CAST(ROUND(ABS(specified_month_sum - budget)) AS BIGINT)
            WHEN specified_month_sum > budget
                THEN 'Over budget by $' || CAST(ROUND(ABS(specified_month_sum - budget)) AS BIGINT)
            ELSE 'On budget' END AS budget_status
FROM joined

)
SELECT household_id, category, category_group, p50_monthly_sum, p85_monthly_sum, avg_monthly_sum, stddev_monthly_sum,
       months_with_spending, avg_percent_variance
FROM ms
