WITH RECURSIVE walk(id, landmark, hops) USING KEY (id, landmark) AS (
    (SELECT dst, dst, 0 FROM root_edges GROUP BY dst ORDER BY count(*) DESC, 1 LIMIT 8)
    UNION ALL
    SELECT DISTINCT src, walk.landmark, walk.hops + 1
    FROM walk JOIN root_edges ON dst = walk.id
    LEFT JOIN recurring.walk AS known ON known.id = src AND known.landmark = walk.landmark
    WHERE known.id IS NULL
)
SELECT * FROM walk
