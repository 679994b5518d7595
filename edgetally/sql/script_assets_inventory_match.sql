SELECT r.name, r.reference_count, CAST(coalesce(k.n, 0) AS BIGINT) AS inventory_keys
FROM (SELECT name, CAST(count(*) AS BIGINT) AS reference_count FROM script_refs GROUP BY name) r
LEFT JOIN (SELECT string_split(asset, '/')[-1] AS seg, count(*) AS n FROM keys GROUP BY 1) k ON k.seg = r.name
