SELECT day, asset, request_count FROM daily
