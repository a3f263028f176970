SELECT kind, row_key, document_id, (label, out_key, in_key, coalesce(visibility, ''), coalesce(
    [(f.name, f.value_text, coalesce(f.visibility, '')) FOR f IN fields IF f.name || f.value_text IS NOT NULL],
    [])) AS body
FROM index_snapshot
