SELECT served_path AS asset, referrer_host, CAST(count(*) AS BIGINT) AS request_count FROM (
    SELECT DISTINCT request_type, asset, ts, status_code,
           CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END AS served_path,
           coalesce(nullif(lower(regexp_extract(split_part(line, '"', 4), '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)), ''), '-') AS referrer_host
    FROM annotated WHERE reason IS NULL AND status_code < 400
) WHERE served_path IN (SELECT asset FROM keys)
GROUP BY ALL
