SELECT strftime(d.day, '%Y-%m-%d') AS id,
       map_from_entries(list(struct_pack(k := k.asset, v := CAST(coalesce(u.request_count, 0) AS BIGINT)))) AS asset_access_count
FROM (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day FROM successes) d
CROSS JOIN keys k
LEFT JOIN daily u ON u.day = d.day AND u.asset = k.asset
GROUP BY d.day
UNION ALL
SELECT 'total' AS id,
       map_from_entries(coalesce(list(struct_pack(k := asset, v := request_count) ORDER BY request_count DESC, asset ASC)
                                 FILTER (WHERE EXISTS (SELECT 1 FROM successes)), [])) AS asset_access_count
FROM totals
