WITH hidden AS (
    SELECT reader, row_key AS end_key, row_key AS hidden_key
    FROM elements JOIN verdicts USING (visibility) WHERE kind = 'vertex' AND without = '' AND verdict != 'T'
), ends AS (
    SELECT reader, label, row_key, unnest([out_key, in_key]) AS end_key
    FROM elements JOIN grants USING (visibility) WHERE kind = 'edge'
)
SELECT reader AS user_name, label, count(DISTINCT row_key) AS n_edges,
       count(DISTINCT row_key) FILTER (WHERE hidden_key IS NOT NULL) AS n_leaking,
       count(DISTINCT hidden_key) AS n_hidden_vertices
FROM ends LEFT JOIN hidden USING (reader, end_key)
WHERE reader IN (SELECT user_name FROM users) GROUP BY ALL
