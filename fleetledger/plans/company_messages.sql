-- Per company with KPI rows: its messages ordered by dt, then vendor (NULL last).
WITH k AS ({kpis}),
m AS ({messages}),
c AS (SELECT DISTINCT "CompanyName" FROM k WHERE "CompanyName" IS NOT NULL),
l AS (
    SELECT "CompanyName", list(text ORDER BY dt, "VendorId" NULLS LAST) AS messages
    FROM m GROUP BY "CompanyName"
)
SELECT c."CompanyName", coalesce(l.messages, []) AS messages,
       CAST(len(coalesce(l.messages, [])) AS INTEGER) AS n_messages
FROM c LEFT JOIN l USING ("CompanyName")
