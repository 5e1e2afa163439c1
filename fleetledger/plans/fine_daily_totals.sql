-- Per business date and currency: report rows, fines, accounts and amounts.
WITH report AS ({report})
SELECT "Date", "Currency",
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum("Transactions") AS BIGINT) AS transactions,
       CAST(sum("Users") AS BIGINT) AS users,
       CAST(sum("Fine") AS DECIMAL(18,2)) AS fine,
       CAST(sum("GMV") AS DECIMAL(18,2)) AS covered,
       CAST(sum("Compensation") AS DECIMAL(18,2)) AS compensation,
       CASE WHEN sum("Fine") <> 0 THEN CAST(sum("GMV") AS DOUBLE) / CAST(sum("Fine") AS DOUBLE) END AS covered_share
FROM report GROUP BY ALL
