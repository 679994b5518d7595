SELECT served_path, CAST(count(*) AS BIGINT) AS request_count
FROM successes WHERE served_path NOT IN (SELECT asset FROM keys) GROUP BY served_path
