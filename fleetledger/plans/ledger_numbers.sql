-- The five number cells of each sheet row, parsed leniently, numbered in stored order.
WITH s AS (
    SELECT row_number() OVER () AS row_no,
           TRY_CAST(replace(replace("Transactions", chr(160), ''), ',', '.') AS DECIMAL(38,10)) AS t,
           TRY_CAST(replace(replace("Users", chr(160), ''), ',', '.') AS DECIMAL(38,10)) AS u,
           TRY_CAST(replace(replace("Fine", chr(160), ''), ',', '.') AS DECIMAL(18,2)) AS fine,
           TRY_CAST(replace(replace("GMV", chr(160), ''), ',', '.') AS DECIMAL(18,2)) AS gmv,
           TRY_CAST(replace(replace("Compensation", chr(160), ''), ',', '.') AS DECIMAL(18,2)) AS compensation
    FROM ledger_sheet
),
p AS (
    SELECT row_no,
           CASE WHEN t = floor(t) THEN CAST(t AS BIGINT) END AS transactions,
           CASE WHEN u = floor(u) THEN CAST(u AS BIGINT) END AS users,
           fine, gmv, compensation
    FROM s
)
SELECT *, coalesce(transactions IS NOT NULL AND users IS NOT NULL AND fine IS NOT NULL
                   AND gmv IS NOT NULL AND compensation IS NOT NULL, false) AS valid
FROM p
