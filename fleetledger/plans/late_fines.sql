-- Per business date: fines, late fines (loaded at or after 05:00 UTC the next day) and late debit.
WITH f AS (
    SELECT DISTINCT ON (payment_id) *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS bd
    FROM payments WHERE {fine_test} AND {range}
),
g AS (
    SELECT *, loaded_utc >= CAST(bd + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 5 HOUR AS late FROM f
)
SELECT strftime(bd, '%Y-%m-%d') AS "Date",
       CAST(count(*) AS BIGINT) AS fines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_fines,
       CAST(coalesce(sum(CASE WHEN late THEN coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0) END), 0) AS DECIMAL(18,2)) AS late_debit
FROM g GROUP BY bd
