WITH stamps AS (
    SELECT kind, id, row_key, 'name' AS stamp, 'xiaolan' AS stamped FROM root_vertices
    UNION ALL SELECT kind, src, row_key, 'age', '3333' FROM root_edges
)
SELECT kind, id, row_key, name, prop_key, value_text, visibility
FROM stamps JOIN root_entries USING (kind, row_key) WHERE wins AND name != stamp
UNION ALL
SELECT kind, id, row_key, stamp, stamp, stamped, '' FROM stamps
