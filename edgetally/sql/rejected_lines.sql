SELECT log_file, line, reason FROM annotated WHERE reason IS NOT NULL
