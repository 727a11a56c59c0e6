SELECT object_key, n_results FROM stored_pages
