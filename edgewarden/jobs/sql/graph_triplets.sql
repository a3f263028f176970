SELECT e.row_key, e.label, src, dst, s.type AS src_type, s.name AS src_name, d.type AS dst_type, d.name AS dst_name
FROM root_edges AS e JOIN root_vertices AS s ON s.id = src JOIN root_vertices AS d ON d.id = dst
