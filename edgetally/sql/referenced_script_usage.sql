SELECT r.name, CAST(coalesce(sum(t.request_count), 0) AS BIGINT) AS request_count
FROM (SELECT DISTINCT name FROM script_refs) r
LEFT JOIN totals t ON string_split(t.asset, '/')[-1] = r.name
GROUP BY r.name
