WITH ends AS (
    SELECT e.row_key, end_id, v.row_key AS found, v.long_id
    FROM (
        SELECT row_key, unnest([out_key, in_key]) AS end_key, unnest([out_long_id, in_long_id]) AS end_id
        FROM store_edges
    ) AS e
    LEFT JOIN store_vertices AS v ON v.row_key = end_key
)
SELECT 'vertex' AS kind, row_key, 'missing_id' AS fault FROM store_vertices WHERE long_id IS NULL
UNION SELECT 'edge', row_key, 'missing_id' FROM ends WHERE end_id IS NULL
UNION SELECT 'edge', row_key, 'dangling_end' FROM ends WHERE found IS NULL
UNION SELECT 'edge', row_key, 'stale_id' FROM ends WHERE end_id != long_id
UNION SELECT kind, row_key, 'bad_visibility' FROM elements ANTI JOIN valid_labels USING (visibility)
UNION SELECT kind, row_key, 'bad_entry_visibility' FROM entries ANTI JOIN valid_labels USING (visibility)
UNION SELECT 'vertex', row_key, 'shared_id' FROM store_vertices QUALIFY count(long_id) OVER (PARTITION BY long_id) > 1
