SELECT CAST(timezone('UTC', file_modified) AS DATE) AS day, reason, CAST(count(*) AS BIGINT) AS line_count
FROM annotated WHERE reason IS NOT NULL GROUP BY ALL
