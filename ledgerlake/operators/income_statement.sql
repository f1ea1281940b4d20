-- December 2024 income statement: group subtotals as columns and net income.
WITH m AS (
    SELECT l.household_id, c.category_group, l.amount
    FROM ledger l LEFT JOIN categories c ON l.category = c.category
    WHERE l.txn_date >= DATE '2024-12-01' AND l.txn_date < DATE '2025-01-01'
),
g AS (
    SELECT household_id,
        CAST(COALESCE(SUM(amount) FILTER (WHERE category_group = 'Revenue'), 0) AS DECIMAL(18,2)) AS revenue,
        CAST(COALESCE(SUM(amount) FILTER (WHERE category_group = 'Cost of revenue'), 0) AS DECIMAL(18,2)) AS cost_of_revenue,
        CAST(COALESCE(SUM(amount) FILTER (WHERE category_group = 'Discretionary'), 0) AS DECIMAL(18,2)) AS discretionary,
        CAST(COALESCE(SUM(amount) FILTER (WHERE category_group = 'Non-discretionary'), 0) AS DECIMAL(18,2)) AS non_discretionary,
        CAST(COALESCE(SUM(amount) FILTER (WHERE category_group = 'Misc'), 0) AS DECIMAL(18,2)) AS misc
    FROM m GROUP BY household_id
)
SELECT *, CAST(revenue + cost_of_revenue + discretionary + non_discretionary + misc AS DECIMAL(18,2)) AS net_income FROM g
