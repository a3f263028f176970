SELECT kind, id, row_key, NULL::BIGINT AS dst, n_properties FROM root_vertices
WHERE id IN (SELECT src FROM root_edges)
UNION ALL
SELECT kind, src, row_key, dst, n_properties FROM root_edges WHERE dst IN (SELECT src FROM root_edges)
