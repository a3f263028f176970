WITH target AS (
    SELECT dst FROM root_edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1
), merged AS (
    SELECT src AS id, count(*) AS n, max(row_key) AS edge_key, arg_max(label, row_key) AS label
    FROM root_edges SEMI JOIN target USING (dst) GROUP BY src
)
SELECT id, row_key, id IN (FROM target) AS is_target, coalesce(n, 0) AS n_merged, edge_key, merged.label
FROM root_vertices LEFT JOIN merged USING (id)
WHERE n > 0 OR id IN (FROM target) OR id = (SELECT min(id) FROM root_vertices)
