SELECT kind, id, row_key, NULL::BIGINT AS src, NULL::BIGINT AS dst, label, visibility, n_properties
FROM root_vertices
UNION ALL
SELECT kind, NULL, row_key, src, dst, label, visibility, n_properties FROM root_edges
