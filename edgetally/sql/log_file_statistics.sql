SELECT log_file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       min(ts) FILTER (WHERE reason IS NULL) AS first_request,
       max(ts) FILTER (WHERE reason IS NULL) AS last_request
FROM annotated GROUP BY log_file
