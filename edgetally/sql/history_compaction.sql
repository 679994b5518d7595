SELECT request_type, asset, ts, status_code, CAST(timezone('UTC', ts) AS DATE) AS day FROM merged
