WITH seen AS (
    SELECT reader, long_id, [out_long_id, in_long_id] AS ends, kind FROM elements JOIN grants USING (visibility)
    WHERE long_id IS NOT NULL OR (out_long_id IS NOT NULL AND in_long_id IS NOT NULL)
), ids AS (
    SELECT reader, id, bool_and(kind = 'edge') AS is_phantom
    FROM (SELECT reader, kind, unnest(if(kind = 'edge', ends, [long_id])) AS id FROM seen) GROUP BY ALL
)
SELECT user_name, len(tokens)::INT AS n_tokens,
       (SELECT count(*) FROM ids WHERE reader = user_name) AS n_vertices,
       (SELECT count(*) FROM ids WHERE reader = user_name AND is_phantom) AS n_phantoms,
       (SELECT count(*) FROM seen WHERE reader = user_name AND kind = 'edge') AS n_edges
FROM users
