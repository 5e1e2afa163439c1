-- Monthly totals per country and currency over the fine report.
WITH report AS ({report})
SELECT substr("Date", 1, 7) AS "Month", "Country", "Currency",
       CAST(sum("Transactions") AS BIGINT) AS transactions,
       CAST(sum("Fine") AS DECIMAL(18,2)) AS fine,
       CAST(sum("GMV") AS DECIMAL(18,2)) AS covered,
       CAST(sum("Compensation") AS DECIMAL(18,2)) AS compensation,
       CASE WHEN sum("Fine") <> 0 THEN CAST(sum("GMV") AS DOUBLE) / CAST(sum("Fine") AS DOUBLE) END AS covered_share
FROM report GROUP BY ALL
