-- Fines the report leaves out, with the first reason that applies.
WITH fines AS (
    SELECT DISTINCT ON (payment_id) *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS business_date
    FROM payments WHERE {fine_test} AND {range}
),
o AS (SELECT DISTINCT ON (vendor_key) vendor_key, vendor_id FROM orgs),
r AS (
    SELECT DISTINCT rd.order_id, rd.account_id, rd.created_utc AS ride_utc
    FROM rides rd JOIN locations l ON l.city_id = rd.city_id
    WHERE rd.account_id IS NOT NULL AND rd.created_utc IS NOT NULL AND {ride_bound}
),
f AS (
    SELECT fines.*, o.vendor_id, o.vendor_key IS NOT NULL AS has_org FROM fines LEFT JOIN o USING (vendor_key)
),
m AS (
    SELECT f.payment_id, max(r.ride_utc) IS NOT NULL AS has_ride,
           arg_max(r.order_id, (r.ride_utc, r.order_id)) AS order_id, max(r.ride_utc) AS ride_utc
    FROM f JOIN r ON r.account_id = f.account_id AND r.ride_utc < f.created_utc
    WHERE f.has_org
    GROUP BY f.payment_id
),
ranked AS (
    SELECT f.payment_id,
           row_number() OVER (PARTITION BY f.account_id, f.business_date
                              ORDER BY m.ride_utc DESC, m.order_id DESC, f.created_utc DESC, f.payment_id DESC) AS rn
    FROM f JOIN m USING (payment_id)
),
judged AS (
    SELECT f.payment_id, f.account_id, f.business_date, f.vendor_key,
           CASE WHEN NOT f.has_org THEN 'no_org'
                WHEN m.payment_id IS NULL THEN 'no_ride'
                WHEN rk.rn <> 1 THEN 'not_latest'
                WHEN f.vendor_id IS NULL OR f.vendor_id NOT IN (SELECT _id FROM vendor_docs WHERE _id IS NOT NULL) THEN 'no_document'
           END AS reason
    FROM f LEFT JOIN m USING (payment_id) LEFT JOIN ranked rk USING (payment_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
