WITH RECURSIVE moves AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS chance FROM member_links
    UNION ALL SELECT id, 0, if(id IN (SELECT src FROM member_links), 0.15, 1) FROM member_ids
), walk(step, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM member_ids WHERE id = 0
    UNION ALL
    SELECT step + 1, dst, sum(score * chance) FROM walk JOIN moves ON src = id WHERE step < 10 GROUP BY ALL
)
SELECT id, coalesce(score, 0) AS score FROM member_ids LEFT JOIN (SELECT * FROM walk WHERE step = 10) USING (id)
