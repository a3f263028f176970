SELECT kind, id, row_key, NULL::BIGINT AS dst, label FROM root_vertices
WHERE id IN (SELECT unnest([id, src, dst]) FROM numeric_loaded)
UNION ALL
SELECT kind, src, row_key, dst, label FROM root_edges SEMI JOIN numeric_loaded USING (src, dst)
