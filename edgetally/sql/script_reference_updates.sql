, files_stored AS (SELECT asset_key, last_modified, string_split(asset_key, '/')[-1] AS name FROM asset_inventory),
named AS (
    SELECT name, string_split_regex(name, '[-.]') AS parts
    FROM (SELECT name FROM files_stored UNION SELECT name FROM script_refs)
),
families AS (
    SELECT name, [parts[1]] || list_filter(parts[2:], lambda p: NOT (
        regexp_full_match(p, 'v?[0-9]+') OR (regexp_full_match(p, '[0-9a-f]{6,}') AND regexp_matches(p, '[0-9]')))) AS parts
    FROM named
),
own AS (SELECT name, max(last_modified) AS last_modified FROM files_stored GROUP BY name),
replaced AS (
    SELECT r.name, o.name IS NOT NULL AS stored, first(s.asset_key ORDER BY s.last_modified DESC, s.asset_key) AS replacement
    FROM families r
    JOIN families f ON f.parts = r.parts AND f.name <> r.name
    JOIN files_stored s ON s.name = f.name
    LEFT JOIN own o ON o.name = r.name
    WHERE o.name IS NULL OR s.last_modified > o.last_modified
    GROUP BY ALL
)
SELECT s.repository, s.filepath, s.linenumber, s.name, r.stored, r.replacement FROM script_refs s JOIN replaced r ON r.name = s.name
