SELECT day, CAST(count(*) AS BIGINT) AS assets_served, CAST(sum(request_count) AS BIGINT) AS request_count
FROM daily GROUP BY day
