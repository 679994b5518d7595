SELECT asset, request_count FROM totals
