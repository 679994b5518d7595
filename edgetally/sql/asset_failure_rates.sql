SELECT asset,
       CAST(count(*) FILTER (WHERE status_code < 400) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS failures,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS failure_share
FROM merged GROUP BY asset
