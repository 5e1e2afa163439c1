-- Subscribed companies without any KPI row in the period.
WITH routes AS (
    SELECT "CompanyName", arg_max("ChatId", row_no) AS "ChatId"
    FROM recipients WHERE in_bot = 1 GROUP BY "CompanyName"
)
SELECT "CompanyName", "ChatId" FROM routes
WHERE "CompanyName" NOT IN (SELECT "CompanyName" FROM oper_metrics WHERE "CompanyName" IS NOT NULL AND {range})
