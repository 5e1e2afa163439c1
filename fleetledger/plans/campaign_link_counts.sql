-- Well-formed links per click date and utm_source value, with distinct signed-in accounts.
WITH l AS (SELECT DISTINCT ON (link_id) * FROM app_links),
s AS (
    SELECT link_id, account_id, clicked_utc, string_split(string_split(url, '?')[2], '&') AS pieces
    FROM l
    WHERE url IS NOT NULL AND len(string_split(url, '?')) = 2
),
v AS (SELECT * FROM s WHERE len(list_filter(pieces, lambda p: strpos(p, '=') = 0)) = 0),
src AS (
    SELECT *, list_filter(pieces, lambda p: split_part(p, '=', 1) = 'utm_source') AS hits FROM v
)
SELECT CAST(clicked_utc + INTERVAL 3 HOUR AS DATE) AS click_date,
       CASE WHEN len(hits) > 0 THEN substr(hits[-1], strpos(hits[-1], '=') + 1) END AS source,
       CAST(count(DISTINCT link_id) AS BIGINT) AS links,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM src GROUP BY ALL
