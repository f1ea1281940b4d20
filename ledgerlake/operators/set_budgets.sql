-- New budget versions from set_budget requests for known categories.
SELECT request_id, household_id, category, CAST(trunc(amount) AS INTEGER) AS budget, requested_at AS set_at
FROM edit_requests
WHERE action = 'set_budget' AND household_id IS NOT NULL AND amount IS NOT NULL
  AND category IN (SELECT category FROM categories)
