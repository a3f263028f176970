WITH RECURSIVE steps AS (
    SELECT unnest(['out', 'either']) AS direction, src, dst, length FROM routable_links
    UNION ALL SELECT unnest(['in', 'either']), dst, src, length FROM routable_links
), walk(direction, id, dist, hops) AS (
    SELECT unnest(['out', 'in', 'either']), id, 0::DOUBLE, 0 FROM member_ids WHERE id = 0
    UNION ALL
    SELECT walk.direction, dst, min(dist + length), hops + 1
    FROM walk JOIN steps ON src = id AND steps.direction = walk.direction
    WHERE hops < 4 GROUP BY ALL
)
SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY direction, id ORDER BY dist, hops) = 1
