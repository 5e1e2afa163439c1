-- Keys without a match in their lookup table, with the records behind them.
WITH routes AS (SELECT "CompanyName", arg_max("ChatId", row_no) AS chat FROM recipients WHERE in_bot = 1 GROUP BY ALL),
k AS (
    SELECT 'payments.vendor_key' AS source, vendor_key AS missing_key, count(DISTINCT payment_id) AS records,
           vendor_key IN (SELECT vendor_key FROM orgs) AS known FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'payments.currency', coalesce(debit_culture, credit_culture), count(DISTINCT payment_id),
           coalesce(debit_culture, credit_culture) IN (SELECT currency_culture FROM currency) FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'currency.country_code', country_code, count(DISTINCT currency_culture),
           country_code IN (SELECT country_code FROM country) FROM currency GROUP BY ALL
    UNION ALL
    SELECT 'rides.city_id', CAST(city_id AS VARCHAR), count(DISTINCT order_id), city_id IN (SELECT city_id FROM locations) FROM rides GROUP BY ALL
    UNION ALL
    SELECT 'orgs.vendor_id', vendor_id, count(DISTINCT vendor_key), vendor_id IN (SELECT _id FROM vendor_docs) FROM orgs GROUP BY ALL
    UNION ALL
    SELECT 'minute_pass.VendorId', "VendorId", count(*),
           "VendorId" IN (SELECT "VendorId" FROM oper_metrics WHERE "VendorId" IS NOT NULL) FROM minute_pass GROUP BY ALL
    UNION ALL
    SELECT 'oper_metrics.CompanyName', "CompanyName", count(*),
           "CompanyName" IN (SELECT "CompanyName" FROM routes WHERE chat IS NOT NULL) FROM oper_metrics GROUP BY ALL
)
SELECT source, missing_key, records FROM k WHERE NOT coalesce(known, false)
