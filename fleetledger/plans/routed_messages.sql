-- Active messages of routed companies, numbered by dt then vendor (NULL last).
WITH k AS ({kpis}),
routes AS (
    SELECT "CompanyName", arg_max("ChatId", row_no) AS "ChatId"
    FROM recipients WHERE in_bot = 1 GROUP BY "CompanyName"
),
a AS (
    SELECT dt, "CompanyName", "VendorId" FROM k
    WHERE "CompanyName" IS NOT NULL AND ("GMVRides_RUB" <> 0 OR "GMVMinutePass_RUB" <> 0)
)
SELECT r."ChatId", a."CompanyName", a.dt, a."VendorId",
       CAST(row_number() OVER (PARTITION BY a."CompanyName" ORDER BY a.dt, a."VendorId" NULLS LAST) AS INTEGER) AS seq
FROM a JOIN routes r ON r."CompanyName" = a."CompanyName"
WHERE r."ChatId" IS NOT NULL
