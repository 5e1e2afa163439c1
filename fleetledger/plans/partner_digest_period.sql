-- KPIs over a whole period per company and vendor, with the date-span label.
WITH m AS (
    SELECT "CompanyName", "VendorId", min(dt) AS first_dt, max(dt) AS last_dt,
           CAST(coalesce(sum("Total_bikespark"), 0) AS BIGINT) AS "Total_bikespark",
           CAST(coalesce(sum(work), 0) AS BIGINT) AS work,
           CAST(coalesce(sum(avail), 0) AS BIGINT) AS avail,
           CAST(coalesce(sum("ActiveUsers"), 0) AS BIGINT) AS "ActiveUsers",
           CAST(coalesce(sum("PaidRides"), 0) AS BIGINT) AS "PaidRides",
           CAST(coalesce(sum("GMVRides_RUB"), 0) AS DECIMAL(18,2)) AS "GMVRides_RUB",
           CAST(coalesce(sum("Cash_RUB"), 0) AS DECIMAL(18,2)) AS "Cash_RUB",
           CAST(coalesce(sum("PaidBonus_RUB"), 0) AS DECIMAL(18,2)) AS "PaidBonus_RUB",
           CAST(coalesce(sum("FreeBonus_RUB"), 0) AS DECIMAL(18,2)) AS "FreeBonus_RUB"
    FROM oper_metrics WHERE {range} GROUP BY ALL
),
p AS (
    SELECT "VendorId", CAST(coalesce(sum("GMVMinutePass_RUB"), 0) AS DECIMAL(18,2)) AS pass
    FROM minute_pass WHERE "VendorId" IS NOT NULL AND {range} GROUP BY ALL
),
j AS (
    SELECT m.*, CAST(coalesce(p.pass, 0) AS DECIMAL(18,2)) AS "GMVMinutePass_RUB"
    FROM m LEFT JOIN p ON p."VendorId" = m."VendorId"
)
SELECT "CompanyName", "VendorId",
       CASE WHEN first_dt = last_dt THEN strftime(first_dt, '%Y-%m-%d')
            ELSE strftime(first_dt, '%Y-%m-%d') || ' - ' || strftime(last_dt, '%Y-%m-%d') END AS date_label,
       "Total_bikespark", work, avail, "ActiveUsers", "PaidRides",
       "GMVRides_RUB", "Cash_RUB", "PaidBonus_RUB", "FreeBonus_RUB", "GMVMinutePass_RUB",
       CAST("GMVRides_RUB" + "GMVMinutePass_RUB" AS DECIMAL(18,2)) AS "GMVTotal_RUB",
       CAST("PaidRides" AS DOUBLE) / nullif(CAST(work AS DOUBLE), 0) AS rides_by_oper,
       CAST("PaidRides" AS DOUBLE) / nullif(CAST("ActiveUsers" AS DOUBLE), 0) AS rides_by_user,
       CAST("GMVRides_RUB" + "GMVMinutePass_RUB" AS DOUBLE) / nullif(CAST(work AS DOUBLE), 0) AS gmv_by_oper,
       CAST(avail AS DOUBLE) / nullif(CAST(work AS DOUBLE), 0) AS avail_by_oper
FROM j
