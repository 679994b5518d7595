SELECT asset, failure_code, CAST(sum(failure_count) AS BIGINT) AS failure_count FROM (
    SELECT asset, status_code AS failure_code, count(*) AS failure_count FROM merged WHERE status_code >= 400 GROUP BY ALL
    UNION ALL
    SELECT asset, failure_code, failure_count FROM failure_report_prior
) GROUP BY ALL
