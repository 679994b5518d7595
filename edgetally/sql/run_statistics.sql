SELECT
    (SELECT CAST(count(DISTINCT log_file) AS BIGINT) FROM access_log_lines) AS log_files,
    (SELECT CAST(count(*) AS BIGINT) FROM access_log_lines) AS log_lines,
    (SELECT CAST(count(*) AS BIGINT) FROM annotated WHERE reason IS NOT NULL) AS rejected_lines,
    (SELECT CAST(count(*) AS BIGINT) FROM asset_inventory) AS inventory_assets,
    (SELECT CAST(count(*) AS BIGINT) FROM new_requests) AS new_requests,
    (SELECT CAST(count(*) AS BIGINT) FROM history) AS history_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM merged) AS merged_requests,
    (SELECT CAST(count(*) AS BIGINT) FROM merged WHERE status_code < 400) AS successful,
    (SELECT CAST(count(*) AS BIGINT) FROM merged WHERE status_code >= 400) AS failed,
    (SELECT CAST(count(*) AS BIGINT) FROM known) AS known,
    (SELECT CAST(count(*) AS BIGINT) FROM merged WHERE status_code < 400) - (SELECT CAST(count(*) AS BIGINT) FROM known) AS unknown
