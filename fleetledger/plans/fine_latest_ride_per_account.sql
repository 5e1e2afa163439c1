-- One matched fine per account and business date, with the number of matched fines.
WITH f AS (
    SELECT DISTINCT ON (payment_id) payment_id, account_id, created_utc
    FROM payments
    WHERE account_id IS NOT NULL AND {fine_test} AND {range}
),
r AS (
    SELECT DISTINCT rd.order_id, rd.account_id, rd.created_utc AS ride_utc
    FROM rides rd JOIN locations l ON l.city_id = rd.city_id
    WHERE rd.account_id IS NOT NULL AND rd.created_utc IS NOT NULL
),
pairs AS (
    SELECT f.payment_id, f.account_id, f.created_utc AS paid_utc, r.order_id, r.ride_utc,
           CAST(f.created_utc + INTERVAL 3 HOUR AS DATE) AS business_date,
           row_number() OVER (PARTITION BY f.payment_id ORDER BY r.ride_utc DESC, r.order_id DESC) AS rn
    FROM f JOIN r ON r.account_id = f.account_id AND r.ride_utc < f.created_utc
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id, business_date
                              ORDER BY ride_utc DESC, order_id DESC, paid_utc DESC, payment_id DESC) AS k,
           count(*) OVER (PARTITION BY account_id, business_date) AS fines
    FROM pairs WHERE rn = 1
)
SELECT account_id, business_date, payment_id, order_id, CAST(fines AS BIGINT) AS fines FROM ranked WHERE k = 1
