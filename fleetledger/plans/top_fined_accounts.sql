-- The accounts with the most fines in the range, ties to the smaller account id.
WITH f AS (
    SELECT DISTINCT ON (payment_id) payment_id, account_id,
           coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0) AS debit
    FROM payments WHERE {fine_test} AND {range}
),
a AS (
    SELECT account_id, count(*) AS fines, sum(debit) AS total FROM f WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, CAST(fines AS BIGINT) AS fines, CAST(total AS DECIMAL(18,2)) AS fine_total,
       CAST(fines AS DOUBLE) / (SELECT count(*) FROM f) AS share
FROM a ORDER BY fines DESC, account_id LIMIT {k}
