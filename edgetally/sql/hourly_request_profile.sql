SELECT CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status_code < 400) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS failures
FROM merged GROUP BY 1
