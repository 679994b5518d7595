SELECT repository, filepath, content FROM source_files
