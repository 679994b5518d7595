SELECT asset, request_count, position FROM ranked
