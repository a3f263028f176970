WITH RECURSIVE origin AS (
    SELECT v.row_key FROM store_vertices AS v LEFT JOIN store_edges AS e ON e.out_key = v.row_key
    WHERE coalesce(v.visibility, '') = '' GROUP BY ALL ORDER BY count(e.row_key) DESC, v.row_key LIMIT 1
), seen AS (
    SELECT reader, kind, row_key, out_key, in_key FROM elements JOIN grants USING (visibility)
), steps AS (
    SELECT e.reader, e.out_key, e.in_key
    FROM seen AS e JOIN seen AS v ON v.reader = e.reader AND v.kind = 'vertex' AND v.row_key = e.in_key
), walk(user_name, row_key, hops) USING KEY (user_name, row_key) AS (
    SELECT user_name, row_key, 0 FROM users, origin
    UNION ALL
    SELECT DISTINCT reader, in_key, walk.hops + 1
    FROM walk JOIN steps ON reader = walk.user_name AND out_key = walk.row_key
    LEFT JOIN recurring.walk AS known ON known.user_name = reader AND known.row_key = in_key
    WHERE known.hops IS NULL
)
SELECT user_name, hops, count(*) AS n_vertices FROM walk GROUP BY ALL
