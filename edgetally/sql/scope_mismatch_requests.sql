SELECT asset, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE status_code < 400) AS BIGINT) AS successes
FROM merged WHERE strpos(asset, 'site/') > 0 AND NOT starts_with(asset, 'site/')
GROUP BY asset
