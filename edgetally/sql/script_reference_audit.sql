SELECT repository, filepath, linenumber, line, name FROM script_refs
