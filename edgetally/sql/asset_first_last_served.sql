SELECT served_path AS asset, min(ts) AS first_served, max(ts) AS last_served,
       CAST(count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS BIGINT) AS days_served,
       CAST(count(*) AS BIGINT) AS request_count
FROM known GROUP BY served_path
