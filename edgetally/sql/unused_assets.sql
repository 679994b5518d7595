SELECT asset FROM totals WHERE request_count = 0
