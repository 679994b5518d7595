, forms AS (
    SELECT asset AS path, ts, request_type, status_code,
           unnest([asset, split_part(asset, '?', 1), url_decode(split_part(asset, '?', 1))]) AS form
    FROM merged WHERE status_code < 400
),
assets AS (SELECT asset_key AS asset, size_bytes FROM asset_inventory WHERE NOT suffix(asset_key, '/')),
names AS (SELECT asset, unnest([asset, regexp_replace(asset, '^site/', '')]) AS form FROM assets),
used AS (
    SELECT DISTINCT n.asset, f.path, f.ts, f.request_type, f.status_code
    FROM forms f JOIN names n ON regexp_replace(f.form, '^site/', '') = n.form
),
usage AS (SELECT asset, count(*) AS n, max(ts) AS last_served FROM used GROUP BY asset),
loaded AS (SELECT name, count(*) AS n FROM script_refs GROUP BY name)
SELECT a.asset, a.size_bytes, CAST(coalesce(u.n, 0) AS BIGINT) AS request_count, u.last_served,
       CAST(coalesce(l.n, 0) AS BIGINT) AS reference_count, u.n IS NULL AND l.n IS NULL AS removable
FROM assets a
LEFT JOIN usage u ON u.asset = a.asset
LEFT JOIN loaded l ON l.name = string_split(a.asset, '/')[-1]
