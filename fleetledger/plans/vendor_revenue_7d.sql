-- Each vendor's revenue of the day and of the seven days ending that day.
WITH k AS ({kpis})
SELECT dt, "CompanyName", "VendorId", "GMVTotal_RUB",
       CAST(sum("GMVTotal_RUB") OVER w AS DECIMAL(18,2)) AS "GMVTotal_RUB_7d",
       CAST(count(*) OVER w AS BIGINT) AS days_with_data_7d
FROM k
WINDOW w AS (PARTITION BY "CompanyName", "VendorId" ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
