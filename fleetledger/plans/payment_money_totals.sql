-- Per distinct payment: debit, credit, balance and the covered part of the debit.
WITH p AS (
    SELECT DISTINCT ON (payment_id) payment_id,
           coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0) AS d,
           coalesce(credit_bonus, 0) + coalesce(credit_fiat, 0) AS c,
           coalesce(balance_before, 0) AS b
    FROM payments
)
SELECT payment_id,
       CAST(d AS DECIMAL(18,2)) AS debit,
       CAST(c AS DECIMAL(18,2)) AS credit,
       CAST(b AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN b <= 0 THEN 0 ELSE least(b, d) END AS DECIMAL(18,2)) AS covered
FROM p
