-- Days with and without metrics per company and vendor, counted against the calendar.
WITH d AS (SELECT DISTINCT "CompanyName", "VendorId", dt FROM oper_metrics),
g AS (SELECT "CompanyName", "VendorId", min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days FROM d GROUP BY ALL)
SELECT "CompanyName", "VendorId", first_dt, last_dt, days,
       (SELECT count(*) FROM range(CAST(first_dt AS TIMESTAMP), CAST(last_dt AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS c(day)
        WHERE NOT EXISTS (SELECT 1 FROM d WHERE d."CompanyName" IS NOT DISTINCT FROM g."CompanyName"
                          AND d."VendorId" IS NOT DISTINCT FROM g."VendorId" AND d.dt = c.day)) AS missing_days,
       (SELECT max(dt) FROM oper_metrics) - last_dt AS silent_days
FROM g
