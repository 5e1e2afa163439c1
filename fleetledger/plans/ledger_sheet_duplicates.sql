-- Report keys that the stored ledger holds more than once.
WITH stored AS ({stored})
SELECT "Date", "City", "Vendor", "Currency", "Comment",
       CAST(count(*) AS BIGINT) AS rows, CAST(sum("Fine") AS DECIMAL(18,2)) AS fine
FROM stored GROUP BY ALL HAVING count(*) > 1
