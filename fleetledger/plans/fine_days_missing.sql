-- Calendar dates of the range without rows in the report before the tax-id lookup.
WITH report AS ({report_core}),
cal AS (
    SELECT strftime(d, '%Y-%m-%d') AS "Date"
    FROM (SELECT unnest(generate_series(CAST({ds} AS TIMESTAMP), CAST({de} AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
)
SELECT "Date" FROM cal WHERE "Date" NOT IN (SELECT "Date" FROM report)
