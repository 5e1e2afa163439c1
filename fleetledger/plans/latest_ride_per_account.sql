-- Each account's latest timed ride and its number of distinct timed rides.
WITH r AS (
    SELECT DISTINCT ON (order_id) order_id, account_id, created_utc, city_id
    FROM rides WHERE account_id IS NOT NULL AND created_utc IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_utc DESC, order_id DESC) AS k,
           count(*) OVER (PARTITION BY account_id) AS rides
    FROM r
)
SELECT account_id, order_id, created_utc, city_id, CAST(rides AS BIGINT) AS rides FROM ranked WHERE k = 1
