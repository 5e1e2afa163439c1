-- Outbox rows of the latest metrics day: one per active vendor of a routed
-- company, numbered by vendor (NULL last), with a readable id from the day's key.
WITH m AS ({messages}),
routes AS (
    SELECT "CompanyName", arg_max("ChatId", row_no) AS "ChatId"
    FROM recipients WHERE in_bot = 1 GROUP BY "CompanyName"
)
SELECT m.dt, r."ChatId", m."CompanyName", m."VendorId",
       CAST(row_number() OVER (PARTITION BY m.dt, m."CompanyName" ORDER BY m."VendorId" NULLS LAST) AS INTEGER) AS seq,
       strftime(m.dt, '%Y-%m-%d') || '/' || hex(m."CompanyName") || '/' || coalesce(hex(m."VendorId"), '-') AS message_id,
       m.text
FROM m JOIN routes r ON r."CompanyName" = m."CompanyName"
WHERE r."ChatId" IS NOT NULL
