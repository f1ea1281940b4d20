-- Ledger rows of the request's household whose description contains the vendor text literally.
SELECT e.request_id, l.id, l.household_id, l.txn_date, l.description, l.amount, l.category
FROM edit_requests e JOIN ledger l
  ON l.household_id = e.household_id AND l.description IS NOT NULL AND strpos(l.description, e.vendor) > 0
WHERE e.action IN ('recategorize_vendor', 'map_vendor') AND e.vendor IS NOT NULL
