SELECT d.day, k.asset, CAST(coalesce(u.request_count, 0) AS BIGINT) AS request_count
FROM (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day FROM successes) d
CROSS JOIN keys k
LEFT JOIN daily u ON u.day = d.day AND u.asset = k.asset
