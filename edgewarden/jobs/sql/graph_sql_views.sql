SELECT s.type AS src_type, e.label, d.type AS dst_type,
       count(*) AS n_edges, count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
FROM root_edges AS e JOIN root_vertices AS s ON s.id = src JOIN root_vertices AS d ON d.id = dst
GROUP BY ALL
