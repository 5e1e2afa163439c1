-- Distinct dated payments with their business date.
SELECT DISTINCT *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS business_date
FROM payments WHERE created_utc IS NOT NULL
