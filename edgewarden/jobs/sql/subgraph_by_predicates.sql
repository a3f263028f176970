WITH passing AS (SELECT * FROM root_vertices WHERE type = 'user' AND age > 15)
SELECT kind, row_key, id, NULL::BIGINT AS dst FROM passing
UNION ALL
SELECT e.kind, e.row_key, src, dst
FROM root_edges AS e JOIN passing AS s ON s.id = src JOIN passing AS d ON d.id = dst
WHERE e.label = 'follows' AND s.age >= d.age
