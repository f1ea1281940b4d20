-- Rows breaking a primary, unique or foreign key of the stored tables.
SELECT 'ledger_pk' AS "check", 'ledger' AS table_name, CAST(id AS VARCHAR) AS row_key
FROM ledger WHERE id IN (SELECT id FROM ledger GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'ledger_unique', 'ledger', CAST(l.id AS VARCHAR)
FROM ledger l JOIN (
    SELECT household_id, card, txn_date, description, amount FROM ledger
    WHERE household_id IS NOT NULL AND card IS NOT NULL AND txn_date IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL HAVING COUNT(*) > 1) d USING (household_id, card, txn_date, description, amount)
UNION ALL
SELECT 'categories_pk', 'categories', category FROM categories
WHERE category IN (SELECT category FROM categories GROUP BY category HAVING COUNT(*) > 1)
UNION ALL
SELECT 'rules_pk', 'rules', CAST(priority AS VARCHAR) FROM rules
WHERE keyword IN (SELECT keyword FROM rules GROUP BY keyword HAVING COUNT(*) > 1)
UNION ALL
SELECT 'budgets_fk', 'budgets', CAST(id AS VARCHAR) FROM budgets
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM categories WHERE category IS NOT NULL)
UNION ALL
SELECT 'vendor_unique', 'vendor_map', CAST(v.id AS VARCHAR) FROM vendor_map v
JOIN (SELECT household_id, vendor FROM vendor_map GROUP BY ALL HAVING COUNT(*) > 1) d USING (household_id, vendor)
UNION ALL
SELECT 'vendor_fk', 'vendor_map', CAST(id AS VARCHAR) FROM vendor_map
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM categories WHERE category IS NOT NULL)
UNION ALL
SELECT 'goals_unique', 'goals', CAST(id AS VARCHAR) FROM goals
WHERE description IN (SELECT description FROM goals GROUP BY description HAVING COUNT(*) > 1)
UNION ALL
SELECT 'items_fk', 'goal_items', CAST(id AS VARCHAR) FROM goal_items
WHERE goal_id IS NOT NULL AND goal_id NOT IN (SELECT id FROM goals WHERE id IS NOT NULL)
UNION ALL
SELECT 'items_unique', 'goal_items', CAST(i.id AS VARCHAR) FROM goal_items i
JOIN (SELECT goal_id, category, date FROM goal_items
      WHERE goal_id IS NOT NULL AND category IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL HAVING COUNT(*) > 1) d USING (goal_id, category, date)
UNION ALL
SELECT 'flags_fk', 'flags', CAST(transaction_id AS VARCHAR) FROM flags
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM ledger WHERE id IS NOT NULL)
