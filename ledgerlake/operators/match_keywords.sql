-- First keyword rule (lowest priority) occurring in each ledger description, ignoring case.
SELECT l.id, l.household_id,
       CAST(MIN(r.priority) AS INTEGER) AS rule_priority,
       arg_min(r.category, r.priority) AS rule_category
FROM ledger l
LEFT JOIN rules r ON contains(lower(l.description), lower(r.keyword))
GROUP BY l.id, l.household_id
