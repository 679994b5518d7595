SELECT log_file, file_modified, line FROM lines
