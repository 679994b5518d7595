SELECT p.asset, p.parsed, u.unique_requests, p.parsed - u.unique_requests AS duplicates
FROM (SELECT asset, CAST(count(*) AS BIGINT) AS parsed FROM parsed GROUP BY asset) p
JOIN (SELECT asset, CAST(count(*) AS BIGINT) AS unique_requests FROM new_requests GROUP BY asset) u USING (asset)
