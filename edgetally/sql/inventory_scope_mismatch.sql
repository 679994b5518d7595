SELECT k.asset, substr(k.asset, 6) AS stripped_key, CAST(coalesce(c.n, 0) AS BIGINT) AS missed_requests
FROM keys k LEFT JOIN success_counts c ON c.served_path = substr(k.asset, 6)
WHERE starts_with(k.asset, 'site/')
