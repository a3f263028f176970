-- The edges of root's graph.
SELECT out_long_id AS src, in_long_id AS dst, if(stated > 0, stated, 1) AS weight, *
FROM root_elements
WHERE kind = 'edge' AND out_long_id IS NOT NULL AND in_long_id IS NOT NULL
