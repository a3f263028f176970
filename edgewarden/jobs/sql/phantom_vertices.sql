SELECT id, count(DISTINCT edge_key) AS n_edges,
       CASE WHEN id IN (SELECT long_id FROM store_vertices) THEN 'hidden'
            WHEN bool_or(end_key IN (SELECT row_key FROM store_vertices)) THEN 'id_mismatch'
            ELSE 'absent' END AS reason
FROM (SELECT row_key AS edge_key, unnest([src, dst]) AS id, unnest([out_key, in_key]) AS end_key FROM root_edges)
WHERE id IN (SELECT id FROM root_vertices WHERE row_key IS NULL)
GROUP BY id
