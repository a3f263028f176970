SELECT kind, row_key, visibility, change_id, n_fields, content FROM index_documents WHERE moment = 'after'
