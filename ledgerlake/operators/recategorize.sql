-- Rows changed by recategorize requests (in request order), with memo notes and unflag marks.
WITH r AS (
    SELECT e.request_id, l.id, l.household_id, l.category AS orig, l.memo, e.category AS new_cat
    FROM edit_requests e JOIN ledger l ON l.id = e.transaction_id
    WHERE e.action = 'recategorize'
),
s AS (
    SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1 THEN orig ELSE LAG(new_cat) OVER w END AS before
    FROM r WINDOW w AS (PARTITION BY id ORDER BY request_id)
),
n AS (
    SELECT *, '. Recategorized by user from ' || COALESCE(before, 'None')
              || CASE WHEN new_cat IS NULL THEN '. Set to NULL by user from ' || COALESCE(before, 'None') ELSE '' END AS note
    FROM s
)
SELECT id, household_id, (list(new_cat ORDER BY request_id DESC))[1] AS category,
       COALESCE(MAX(memo), '') || string_agg(note, '' ORDER BY request_id) AS memo,
       id IN (SELECT transaction_id FROM flags) AS unflagged
FROM n GROUP BY id, household_id
