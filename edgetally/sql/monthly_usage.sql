SELECT CAST(date_trunc('month', day) AS DATE) AS month, asset, CAST(sum(request_count) AS BIGINT) AS request_count
FROM daily GROUP BY ALL
