SELECT search_term, repository, filepath FROM hits
