SELECT CAST(timezone('UTC', ts) AS DATE) AS day, asset, status_code AS failure_code, CAST(count(*) AS BIGINT) AS failure_count
FROM merged WHERE status_code >= 400 GROUP BY ALL
