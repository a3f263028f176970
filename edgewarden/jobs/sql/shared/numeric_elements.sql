-- The numeric graph's vertices and edges together, with valid keys as numbers.
SELECT * REPLACE (coalesce(visibility, '') AS visibility),
       if(kind = 'vertex' AND row_key SIMILAR TO '[+-]?[0-9]+', try_cast(row_key AS BIGINT), NULL) AS id,
       if(out_key SIMILAR TO '[+-]?[0-9]+', try_cast(out_key AS BIGINT), NULL) AS src,
       if(in_key SIMILAR TO '[+-]?[0-9]+', try_cast(in_key AS BIGINT), NULL) AS dst
FROM (
    SELECT 'vertex' AS kind, * FROM numeric_vertices
    UNION ALL BY NAME
    SELECT 'edge' AS kind, * FROM numeric_edges
)
