-- Shape check, root and number of distinct keys of every distinct link.
WITH l AS (SELECT DISTINCT ON (link_id) link_id, url FROM app_links),
s AS (
    SELECT link_id, url,
           CASE WHEN url IS NOT NULL AND len(string_split(url, '?')) = 2 THEN string_split(string_split(url, '?')[2], '&') END AS pieces
    FROM l
),
v AS (
    SELECT link_id, url, pieces,
           coalesce(pieces IS NOT NULL AND len(list_filter(pieces, lambda p: strpos(p, '=') = 0)) = 0, false) AS valid
    FROM s
)
SELECT link_id, valid,
       CASE WHEN valid THEN string_split(url, '?')[1] END AS root,
       CASE WHEN valid THEN CAST(len(list_distinct(list_transform(pieces, lambda p: split_part(p, '=', 1)))) AS INTEGER) END AS n_params
FROM v
