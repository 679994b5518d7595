SELECT repository, filepath, content FROM files
