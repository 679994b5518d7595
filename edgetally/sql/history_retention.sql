SELECT CAST(timezone('UTC', ts) AS DATE) AS day, asset, status_code, count(*) AS request_count
FROM merged
WHERE timezone('UTC', ts) < TIMESTAMP '2025-07-01'
GROUP BY ALL
