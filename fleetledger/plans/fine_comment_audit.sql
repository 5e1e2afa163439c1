-- Distinct raw comments of the range with payment counts and both keyword tests.
SELECT comment,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS payments,
       {ascii_test} AS ascii_match,
       {unicode_test} AS unicode_match
FROM payments
WHERE comment IS NOT NULL AND {range}
GROUP BY comment
