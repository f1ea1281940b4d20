-- Categories by name and rules by priority, with positions.
SELECT 'category' AS kind, category AS name, category_group AS value,
       CAST(ROW_NUMBER() OVER (ORDER BY category) AS INTEGER) AS position FROM categories
UNION ALL
SELECT 'rule', keyword, category, CAST(ROW_NUMBER() OVER (ORDER BY priority, keyword) AS INTEGER) FROM rules
