-- Distinct fine payments of a business-date range.
SELECT DISTINCT ON (payment_id)
       payment_id, account_id, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS business_date,
       vendor_key, comment
FROM payments
WHERE {fine_test} AND {range}
