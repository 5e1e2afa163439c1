-- Vendors without a vendor document, with their fines in the range.
WITH o AS (SELECT DISTINCT ON (vendor_key) vendor_key, vendor_id, company_name FROM orgs),
f AS (
    SELECT DISTINCT ON (payment_id) payment_id, vendor_key FROM payments WHERE {fine_test} AND {range}
)
SELECT o.vendor_key, o.vendor_id, o.company_name,
       CAST((SELECT count(*) FROM f WHERE f.vendor_key = o.vendor_key) AS BIGINT) AS fines
FROM o
WHERE o.vendor_id IS NULL OR o.vendor_id NOT IN (SELECT _id FROM vendor_docs WHERE _id IS NOT NULL)
