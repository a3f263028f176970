-- The vertices of root's graph, phantoms included.
WITH listed AS (
    SELECT long_id AS id, * FROM root_elements
    WHERE kind = 'vertex' AND long_id IS NOT NULL
    QUALIFY row_key = min(row_key) OVER (PARTITION BY long_id)
)
SELECT * FROM listed
UNION ALL BY NAME
SELECT DISTINCT id, 'vertex' AS kind, []::VARCHAR[] AS names, 0 AS n_properties
FROM (SELECT unnest([src, dst]) AS id FROM root_edges) ANTI JOIN listed USING (id)
