-- The rendered digest message of every active KPI row with a company.
WITH f AS ({fields})
SELECT dt, "CompanyName", "VendorId", {text} AS text FROM f
