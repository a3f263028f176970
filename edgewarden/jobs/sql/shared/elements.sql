-- The store's vertices and edges together.
SELECT * REPLACE (coalesce(visibility, '') AS visibility), visibility AS stored_visibility
FROM (
    SELECT 'vertex' AS kind, * FROM store_vertices
    UNION ALL BY NAME
    SELECT 'edge' AS kind, * FROM store_edges
)
