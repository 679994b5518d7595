SELECT day, asset, CAST(sum(request_count) AS BIGINT) AS request_count
FROM daily GROUP BY CUBE (day, asset)
