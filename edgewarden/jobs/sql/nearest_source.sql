WITH RECURSIVE walk(id, best) USING KEY (id) AS (
    SELECT DISTINCT member_id, {dist: 0::DOUBLE, source_id: member_id} FROM members WHERE pos = 'professor'
    UNION ALL
    SELECT dst, min({dist: walk.best.dist + length, source_id: walk.best.source_id}) AS offer
    FROM walk JOIN routable_links ON src = walk.id LEFT JOIN recurring.walk AS known ON known.id = dst
    GROUP BY dst HAVING count(known.id) = 0 OR offer < min(known.best)
)
SELECT id, coalesce(best.dist, 'Infinity') AS dist, best.source_id FROM member_ids LEFT JOIN walk USING (id)
