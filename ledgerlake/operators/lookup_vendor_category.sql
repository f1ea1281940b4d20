-- Mapped category of each vendor named in a request.
SELECT e.request_id, e.household_id, e.vendor, v.category AS mapped_category
FROM edit_requests e LEFT JOIN vendor_map v ON v.household_id = e.household_id AND v.vendor = e.vendor
WHERE e.vendor IS NOT NULL
