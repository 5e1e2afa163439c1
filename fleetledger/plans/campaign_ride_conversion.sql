-- Signed-in openings of well-formed links per source and campaign, and those that a ride
-- of the account followed in less than the given hours.
WITH l AS (SELECT DISTINCT ON (link_id) * FROM app_links),
s AS (
    SELECT link_id, account_id, clicked_utc, string_split(string_split(url, '?')[2], '&') AS pieces
    FROM l
    WHERE account_id IS NOT NULL AND url IS NOT NULL AND len(string_split(url, '?')) = 2
),
v AS (
    SELECT link_id, account_id, clicked_utc,
           list_filter(pieces, lambda p: split_part(p, '=', 1) = 'utm_source') AS sources,
           list_filter(pieces, lambda p: split_part(p, '=', 1) = 'utm_campaign') AS campaigns
    FROM s
    WHERE len(list_filter(pieces, lambda p: strpos(p, '=') = 0)) = 0
),
c AS (
    SELECT *, EXISTS (
        SELECT 1 FROM rides r
        WHERE r.account_id = v.account_id AND r.created_utc >= v.clicked_utc
          AND r.created_utc < v.clicked_utc + INTERVAL {hours} HOUR
    ) AS hit
    FROM v
)
SELECT CASE WHEN len(sources) > 0 THEN substr(sources[-1], strpos(sources[-1], '=') + 1) END AS source,
       CASE WHEN len(campaigns) > 0 THEN substr(campaigns[-1], strpos(campaigns[-1], '=') + 1) END AS campaign,
       CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS converted,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       count(*) FILTER (WHERE hit) / count(*) AS conversion
FROM c GROUP BY ALL
