SELECT i.asset_key AS asset, CAST(coalesce(c.n, 0) AS BIGINT) AS full_responses,
       CAST(coalesce(c.n, 0) * i.size_bytes AS BIGINT) AS bytes_estimate
FROM asset_inventory i
LEFT JOIN (SELECT served_path, count(*) AS n FROM known WHERE status_code = 200 GROUP BY 1) c ON c.served_path = i.asset_key
