-- Distinct rides with an account and a time, with their business date.
SELECT DISTINCT *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS business_date
FROM rides WHERE created_utc IS NOT NULL AND account_id IS NOT NULL
