-- Every member with the fewest links that lead to member 3.
WITH RECURSIVE walk(id, hops) USING KEY (id) AS (
    SELECT id, 0 FROM member_ids WHERE id = 3
    UNION ALL
    SELECT DISTINCT src, walk.hops + 1
    FROM walk JOIN member_links ON dst = walk.id LEFT JOIN recurring.walk AS known ON known.id = src
    WHERE known.id IS NULL
)
SELECT id, hops FROM member_ids LEFT JOIN walk USING (id)
