-- Each vendor's first reported day next to its latest one.
WITH k AS ({kpis}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY "CompanyName", "VendorId" ORDER BY dt) AS up,
           row_number() OVER (PARTITION BY "CompanyName", "VendorId" ORDER BY dt DESC) AS down
    FROM k
)
SELECT f."CompanyName", f."VendorId",
       f.dt AS first_dt, f."PaidRides" AS first_rides, f."GMVTotal_RUB" AS first_gmv, f.rides_by_oper AS first_rides_by_oper,
       l.dt AS last_dt, l."PaidRides" AS last_rides, l."GMVTotal_RUB" AS last_gmv, l.rides_by_oper AS last_rides_by_oper,
       CAST(l."GMVTotal_RUB" - f."GMVTotal_RUB" AS DECIMAL(18,2)) AS gmv_change
FROM r f JOIN r l ON l."CompanyName" IS NOT DISTINCT FROM f."CompanyName" AND l."VendorId" IS NOT DISTINCT FROM f."VendorId"
WHERE f.up = 1 AND l.down = 1
