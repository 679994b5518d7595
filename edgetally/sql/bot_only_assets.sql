, agents AS (
    SELECT request_type, asset, ts, status_code,
           CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END AS served_path,
           length(line) - length(replace(line, '"', '')) >= 6
               AND regexp_matches(lower(split_part(line, '"', 6)), 'bot|crawler|probe|curl/|python-requests') AS bot
    FROM annotated WHERE reason IS NULL AND status_code < 400
)
SELECT served_path AS asset, count(DISTINCT (request_type, asset, ts, status_code)) AS request_count, max(ts) AS last_served
FROM agents WHERE served_path IN (SELECT asset FROM keys)
GROUP BY served_path HAVING bool_and(bot)
