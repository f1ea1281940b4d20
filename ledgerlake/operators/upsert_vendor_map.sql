-- Vendor map after accepted mapping requests: the last request per household and vendor decides.
WITH r AS (
    SELECT household_id, vendor, (list(category ORDER BY request_id DESC))[1] AS category
    FROM edit_requests
    WHERE action IN ('map_vendor', 'recategorize_vendor') AND vendor IS NOT NULL
      AND (category IS NULL OR category IN (SELECT category FROM categories))
    GROUP BY household_id, vendor
)
SELECT household_id, vendor, category FROM r WHERE category IS NOT NULL
UNION ALL
SELECT v.household_id, v.vendor, v.category FROM vendor_map v
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.household_id = v.household_id AND r.vendor = v.vendor)
