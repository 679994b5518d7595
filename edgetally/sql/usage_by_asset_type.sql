SELECT CASE WHEN strpos(seg, '.') > 0 THEN lower(string_split(seg, '.')[-1]) ELSE '' END AS asset_type,
       CAST(count(*) AS BIGINT) AS assets, CAST(sum(request_count) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE request_count = 0) AS BIGINT) AS unused
FROM (SELECT string_split(asset, '/')[-1] AS seg, request_count FROM totals) GROUP BY 1
