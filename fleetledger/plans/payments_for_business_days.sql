-- Payments (repeats kept) of business dates in range whose vendor has a company type in the list.
SELECT p.*, CAST(p.created_utc + INTERVAL 3 HOUR AS DATE) AS business_date
FROM payments p
WHERE {range}
  AND p.vendor_key IN (SELECT vendor_key FROM orgs WHERE company_type IN ({types}))
