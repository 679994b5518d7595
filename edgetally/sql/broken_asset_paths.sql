SELECT path, last_success, min(f.ts) AS first_failure, count(*) AS failures_since
FROM (SELECT split_part(asset, '?', 1) AS path, ts FROM merged WHERE status_code >= 400) f
JOIN (SELECT split_part(asset, '?', 1) AS path, max(ts) AS last_success FROM merged WHERE status_code < 400 GROUP BY 1) s
USING (path)
WHERE f.ts > last_success
GROUP BY path, last_success
