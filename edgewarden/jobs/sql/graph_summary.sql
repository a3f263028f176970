SELECT count(*) AS n_vertices, (SELECT count(*) FROM root_edges) AS n_edges FROM root_vertices
