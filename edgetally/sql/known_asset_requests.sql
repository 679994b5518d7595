SELECT request_type, asset, ts, status_code, served_path FROM known
