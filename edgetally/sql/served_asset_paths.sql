SELECT request_type, asset, ts, status_code,
       CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END AS served_path
FROM new_requests WHERE status_code < 400
