SELECT request_type, asset, ts, status_code FROM new_requests
