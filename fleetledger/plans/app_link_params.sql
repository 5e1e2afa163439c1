-- Distinct keys of every well-formed link with the value of the key's last occurrence.
WITH l AS (SELECT DISTINCT ON (link_id) link_id, url FROM app_links),
s AS (
    SELECT link_id, string_split(string_split(url, '?')[2], '&') AS pieces
    FROM l
    WHERE url IS NOT NULL AND len(string_split(url, '?')) = 2
),
v AS (SELECT * FROM s WHERE len(list_filter(pieces, lambda p: strpos(p, '=') = 0)) = 0),
e AS (
    SELECT link_id, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS piece FROM v
),
kv AS (
    SELECT link_id, pos, split_part(piece, '=', 1) AS key, substr(piece, strpos(piece, '=') + 1) AS value FROM e
)
SELECT link_id, key, arg_max(value, pos) AS value FROM kv GROUP BY link_id, key
