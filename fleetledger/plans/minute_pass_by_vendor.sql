-- Minute-pass revenue per vendor over the whole input.
SELECT "VendorId", CAST(coalesce(sum("GMVMinutePass_RUB"), 0) AS DECIMAL(18,2)) AS "GMVMinutePass_RUB"
FROM minute_pass WHERE "VendorId" IS NOT NULL GROUP BY ALL
