SELECT i.asset_key AS asset, i.last_modified,
       CAST((SELECT count(*) FROM known x WHERE x.served_path = i.asset_key AND x.ts < i.last_modified) AS BIGINT) AS served_before
FROM asset_inventory i
WHERE NOT EXISTS (SELECT 1 FROM known x WHERE x.served_path = i.asset_key AND x.ts >= i.last_modified)
