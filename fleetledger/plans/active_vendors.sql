-- Which KPI rows have any ride or pass revenue.
WITH k AS ({kpis})
SELECT dt, "CompanyName", "VendorId", ("GMVRides_RUB" <> 0 OR "GMVMinutePass_RUB" <> 0) AS active FROM k
