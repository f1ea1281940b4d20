-- Newest budget of each budgetable known category per household with budgets; NULL if never set.
WITH b AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY household_id, category ORDER BY set_at DESC, id DESC) AS rn FROM budgets
)
SELECT h.household_id, c.category, b.budget, b.set_at
FROM (SELECT DISTINCT household_id FROM budgets) h
CROSS JOIN (SELECT DISTINCT category FROM categories WHERE category NOT IN ('Salary', 'Rental income', 'Travel')) c
LEFT JOIN b ON b.household_id = h.household_id AND b.category = c.category AND b.rn = 1
