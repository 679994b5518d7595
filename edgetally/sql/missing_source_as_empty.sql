SELECT request_type, asset, ts, status_code FROM request_history WHERE false
