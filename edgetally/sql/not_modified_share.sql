SELECT served_path AS asset, CAST(count(*) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status_code = 304) AS BIGINT) AS not_modified,
       count(*) FILTER (WHERE status_code = 304) / count(*) AS share
FROM known GROUP BY served_path
