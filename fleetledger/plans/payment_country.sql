-- Per distinct payment: currency culture, its country code and country.
WITH p AS (
    SELECT DISTINCT ON (payment_id) payment_id, coalesce(debit_culture, credit_culture) AS currency
    FROM payments
)
SELECT p.payment_id, p.currency, cu.country_code, cn.country
FROM p
LEFT JOIN currency cu ON cu.currency_culture = p.currency
LEFT JOIN country cn ON cn.country_code = cu.country_code
