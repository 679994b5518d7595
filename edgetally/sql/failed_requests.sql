SELECT request_type, asset, ts, status_code FROM merged WHERE status_code >= 400
