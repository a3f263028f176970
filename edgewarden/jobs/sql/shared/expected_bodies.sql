SELECT kind, row_key, n_fields, content, (label, out_key, in_key, visibility, coalesce(fields, [])) AS body
FROM index_documents WHERE moment = 'before'
