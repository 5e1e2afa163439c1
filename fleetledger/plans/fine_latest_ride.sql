-- Each fine with its account's latest strictly earlier ride in a known city.
WITH f AS (
    SELECT DISTINCT ON (payment_id) payment_id, account_id, created_utc
    FROM payments
    WHERE account_id IS NOT NULL AND {fine_test} AND {range}
),
r AS (
    SELECT DISTINCT rd.order_id, rd.account_id, rd.created_utc AS ride_utc, rd.city_id, l.city
    FROM rides rd JOIN locations l ON l.city_id = rd.city_id
    WHERE rd.account_id IS NOT NULL AND rd.created_utc IS NOT NULL
),
pairs AS (
    SELECT f.payment_id, f.account_id, f.created_utc AS paid_utc, r.order_id, r.ride_utc, r.city_id, r.city,
           row_number() OVER (PARTITION BY f.payment_id ORDER BY r.ride_utc DESC, r.order_id DESC) AS rn
    FROM f JOIN r ON r.account_id = f.account_id AND r.ride_utc < f.created_utc
)
SELECT payment_id, account_id, paid_utc, order_id, ride_utc, city_id, city FROM pairs WHERE rn = 1
