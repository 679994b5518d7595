SELECT request_type, asset, ts, status_code, CAST(timezone('UTC', ts) AS DATE) AS day FROM (
    SELECT request_type, asset, ts, status_code FROM new_requests
    EXCEPT
    SELECT request_type, asset, ts, status_code FROM history
)
