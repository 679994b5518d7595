, paths AS (
    SELECT split_part(CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END, '?', 1) AS path, ts, status_code
    FROM merged
),
named AS (
    SELECT path, regexp_extract(path, '^(.*/)?([^/]*)$', 1) AS place,
           string_split_regex(regexp_extract(path, '^(.*/)?([^/]*)$', 2), '[-.]') AS parts
    FROM (SELECT path FROM paths UNION SELECT asset_key FROM asset_inventory)
),
families AS (
    SELECT path, place, [parts[1]] || list_filter(parts[2:], lambda p: NOT (
        regexp_full_match(p, 'v?[0-9]+') OR (regexp_full_match(p, '[0-9a-f]{6,}') AND regexp_matches(p, '[0-9]')))) AS parts
    FROM named
),
newer AS (
    SELECT p.path, i.asset_key, i.last_modified
    FROM families p
    JOIN families f ON f.place = p.place AND f.parts = p.parts AND f.path <> p.path
    JOIN asset_inventory i ON i.asset_key = f.path
    LEFT JOIN asset_inventory own ON own.asset_key = p.path
    WHERE own.asset_key IS NULL OR i.last_modified > own.last_modified
),
replaced AS (
    SELECT path, min(last_modified) AS superseded_at, first(asset_key ORDER BY last_modified DESC, asset_key) AS replacement
    FROM newer GROUP BY path
)
SELECT r.path, r.replacement, r.superseded_at, count(*) AS requests, count(*) FILTER (status_code >= 400) AS failures,
       max(ts) AS last_requested
FROM replaced r JOIN paths p ON p.path = r.path AND p.ts >= r.superseded_at
GROUP BY ALL
