-- Formatted digest values of every active KPI row with a company: money rounded
-- to whole units half to even, ratios to two decimals, digits grouped by spaces.
WITH k AS ({kpis})
SELECT dt, "CompanyName", "VendorId",
       replace("VendorId", '_', ' ') AS heading,
       strftime(dt, '%Y-%m-%d') AS date_label,
       replace(format('{{:,.0f}}', CAST("GMVTotal_RUB" AS DOUBLE)), ',', ' ') AS total,
       replace(format('{{:,.0f}}', CAST("GMVMinutePass_RUB" AS DOUBLE)), ',', ' ') AS pass,
       replace(format('{{:,.0f}}', CAST("GMVRides_RUB" AS DOUBLE)), ',', ' ') AS rides,
       replace(format('{{:,.0f}}', CAST("Cash_RUB" AS DOUBLE)), ',', ' ') AS cash,
       replace(format('{{:,.0f}}', CAST("PaidBonus_RUB" AS DOUBLE)), ',', ' ') AS paid_bonus,
       replace(format('{{:,.0f}}', CAST("FreeBonus_RUB" AS DOUBLE)), ',', ' ') AS free_bonus,
       replace(format('{{:,}}', "PaidRides"), ',', ' ') AS paid_rides,
       replace(format('{{:,}}', "Total_bikespark"), ',', ' ') AS fleet,
       replace(format('{{:,}}', work), ',', ' ') AS operating,
       replace(format('{{:,}}', avail), ',', ' ') AS available,
       replace(format('{{:,.2f}}', coalesce(rides_by_oper, 0.0)), ',', ' ') AS per_vehicle,
       replace(format('{{:,.2f}}', coalesce(gmv_by_oper, 0.0)), ',', ' ') AS revenue_per_vehicle,
       replace(format('{{:,.2f}}', coalesce(rides_by_user, 0.0)), ',', ' ') AS per_user,
       replace(format('{{:,.2f}}', coalesce(avail_by_oper * 100, 0.0)), ',', ' ') || '%' AS availability,
       replace("CompanyName", '_', ' ') AS footer
FROM k
WHERE "CompanyName" IS NOT NULL AND ("GMVRides_RUB" <> 0 OR "GMVMinutePass_RUB" <> 0)
