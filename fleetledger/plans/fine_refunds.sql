-- Refunds set against earlier fines of the account and currency, oldest first. The open
-- amount after each entry is the running balance less its lowest point below 0.
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments WHERE account_id IS NOT NULL AND created_utc IS NOT NULL AND {fine_test}),
e AS (
    SELECT payment_id, account_id, created_utc, coalesce(debit_culture, credit_culture) AS currency,
           coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0) - coalesce(credit_bonus, 0) - coalesce(credit_fiat, 0) AS net
    FROM p
),
s AS (
    SELECT *, sum(net) OVER w AS balance, sum(greatest(net, 0)) OVER w AS place
    FROM e WHERE net <> 0
    WINDOW w AS (PARTITION BY account_id, currency ORDER BY created_utc, payment_id)
),
o AS (
    SELECT *, place - (balance - least(0, min(balance) OVER (PARTITION BY account_id, currency ORDER BY created_utc, payment_id))) AS repaid
    FROM s
),
c AS (
    SELECT c.*, coalesce((SELECT max(r.repaid) FROM o r WHERE r.net < 0 AND r.account_id = c.account_id
                          AND r.currency IS NOT DISTINCT FROM c.currency), 0) AS total
    FROM o c WHERE c.net > 0
)
SELECT payment_id, account_id, currency, created_utc AS charged_utc, CAST(net AS DECIMAL(18,2)) AS amount,
       CAST(greatest(0, least(net, total - (place - net))) AS DECIMAL(18,2)) AS refunded,
       (SELECT min(r.created_utc) FROM o r WHERE r.net < 0 AND r.account_id = c.account_id
        AND r.currency IS NOT DISTINCT FROM c.currency AND r.repaid >= c.place) AS repaid_utc
FROM c
