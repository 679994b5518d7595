SELECT request_type, asset, ts, status_code,
       CASE WHEN ts IS NULL THEN 'null_ts' ELSE 'null_status' END AS problem
FROM request_history WHERE ts IS NULL OR status_code IS NULL
