WITH RECURSIVE voting(step, id, community) AS (
    SELECT DISTINCT 0, src, src FROM neighbours
    UNION ALL
    SELECT step + 1, dst, community FROM voting JOIN neighbours ON src = id WHERE step < 5
    GROUP BY step, dst, community
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1
)
SELECT *, count(*) OVER (PARTITION BY community) AS community_size
FROM (
    SELECT id, coalesce(community, id) AS community
    FROM member_ids LEFT JOIN (SELECT * FROM voting WHERE step = 5) USING (id)
)
