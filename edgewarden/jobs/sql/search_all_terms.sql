SELECT search_id, kind, row_key, n_hits FROM hits
