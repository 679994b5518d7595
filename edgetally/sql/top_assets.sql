SELECT asset, request_count, position FROM ranked WHERE position <= 20
