SELECT split_part(served_path, '?', 1) AS asset, CAST(count(*) AS BIGINT) AS query_requests
FROM successes
WHERE strpos(served_path, '?') > 0 AND split_part(served_path, '?', 1) IN (SELECT asset FROM keys)
GROUP BY 1
