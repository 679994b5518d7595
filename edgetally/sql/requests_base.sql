-- Shared steps. Times are compared as instants; days and hours are taken in UTC.
WITH lines AS (
    SELECT log_file, file_modified,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM access_log_lines
),
cut AS (
    SELECT log_file, file_modified, line,
           strpos(line, ' REST.GET.OBJECT ') > 0 AS is_get,
           strpos(line, '"') > 0 AS has_quote,
           string_split(rtrim(split_part(line, '"', 2), ' '), ' ') AS toks,
           split_part(line, '"', 1) AS head,
           strpos(line, 'HTTP/1.1"') AS status_at
    FROM lines
),
marks AS (
    SELECT *,
           strpos(head, '[') AS open_at,
           strpos(head, ']') AS close_at,
           len(toks) = 3 AND length(toks[2]) > 0 AS request_ok,
           CASE WHEN len(toks) >= 2 THEN substr(toks[2], 2) END AS req_asset,
           substr(line, status_at + 10, 3) AS status_text
    FROM cut
),
timed AS (
    SELECT *,
           CASE WHEN open_at > 0 AND close_at > open_at
                     AND regexp_full_match(substr(head, open_at + 1, close_at - open_at - 1),
                                           '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                THEN try_strptime(substr(head, open_at + 1, close_at - open_at - 1), '%d/%b/%Y:%H:%M:%S %z')
           END AS ts
    FROM marks
),
annotated AS (
    SELECT log_file, file_modified, line,
           toks[1] AS request_type, req_asset AS asset, ts,
           CASE WHEN status_at > 0 AND regexp_full_match(status_text, '[0-9]{3}') THEN CAST(status_text AS INTEGER) END AS status_code,
           CASE WHEN NOT is_get THEN 'not_get_object'
                WHEN NOT has_quote THEN 'no_request'
                WHEN NOT request_ok THEN 'bad_request'
                WHEN open_at = 0 THEN 'no_ts_open'
                WHEN close_at = 0 THEN 'no_ts_close'
                WHEN close_at < open_at THEN 'ts_reversed'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN strpos(req_asset, 'site/') = 0 THEN 'out_of_scope'
                WHEN NOT (status_at > 0 AND regexp_full_match(status_text, '[0-9]{3}')) THEN 'bad_status'
           END AS reason
    FROM timed
),
parsed AS (
    SELECT request_type, asset, ts, status_code FROM annotated WHERE reason IS NULL
),
new_requests AS (
    SELECT DISTINCT request_type, asset, ts, status_code FROM parsed
),
history AS (
    SELECT request_type, asset, ts, status_code FROM request_history
    WHERE ts IS NOT NULL AND status_code IS NOT NULL
),
merged AS (
    SELECT request_type, asset, ts, status_code FROM new_requests
    UNION
    SELECT request_type, asset, ts, status_code FROM history
),
successes AS (
    SELECT *, CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END AS served_path
    FROM merged WHERE status_code < 400
),
keys AS (
    SELECT asset_key AS asset FROM asset_inventory
),
known AS (
    SELECT * FROM successes WHERE served_path IN (SELECT asset FROM keys)
),
success_counts AS (
    SELECT served_path, count(*) AS n FROM successes GROUP BY served_path
),
totals AS (
    SELECT k.asset, CAST(coalesce(c.n, 0) AS BIGINT) AS request_count
    FROM keys k LEFT JOIN success_counts c ON c.served_path = k.asset
),
ranked AS (
    SELECT asset, request_count,
           CAST(row_number() OVER (ORDER BY request_count DESC, asset ASC) AS INTEGER) AS position
    FROM totals
),
daily AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, served_path AS asset, CAST(count(*) AS BIGINT) AS request_count
    FROM known GROUP BY ALL
),
files AS (
    SELECT DISTINCT repository, filepath, content FROM source_files
),
hits AS (
    SELECT t.term AS search_term, f.repository, f.filepath
    FROM files f, (VALUES ('CDN_URL'), ('CDN_HOST')) AS t(term)
    WHERE strpos(lower(f.content), lower(t.term)) > 0
),
selected AS (
    SELECT f.* FROM files f
    WHERE EXISTS (SELECT 1 FROM hits h WHERE h.repository = f.repository AND h.filepath = f.filepath)
),
file_lines AS (
    SELECT s.repository, s.filepath, CAST(u.pos AS INTEGER) AS linenumber,
           regexp_replace(u.raw, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS trimmed
    FROM selected s,
         LATERAL (SELECT unnest(string_split(s.content, chr(10))) AS raw,
                         generate_subscripts(string_split(s.content, chr(10)), 1) AS pos) u
),
script_refs AS (
    SELECT repository, filepath, linenumber,
           replace(replace(replace(replace(replace(trimmed, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS line,
           regexp_extract(trimmed, '(?i)<script\s+[^>]*src=["''][^"'']*/([^"'']+\.js)["'']', 1) AS name
    FROM file_lines
    WHERE regexp_extract(trimmed, '(?i)<script\s+[^>]*src=["''][^"'']*/([^"'']+\.js)["'']', 1) <> ''
)
