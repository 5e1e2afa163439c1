-- Each calendar date from the first stored date to a week after the last, and whether it is stored.
WITH stored AS ({stored}),
span AS (SELECT CAST(min("Date") AS DATE) AS lo, CAST(max("Date") AS DATE) AS hi FROM stored),
cal AS (
    SELECT strftime(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 7 DAY, INTERVAL 1 DAY)), '%Y-%m-%d') AS "Date"
    FROM span
)
SELECT "Date", "Date" IN (SELECT "Date" FROM stored) AS loaded FROM cal
