WITH RECURSIVE reach(id, other) AS (
    SELECT id, id FROM member_ids
    UNION SELECT id, dst FROM reach JOIN member_links ON src = other
)
SELECT there.id, min(there.other) AS component, count(*) AS component_size
FROM reach AS there JOIN reach AS back ON back.id = there.other AND back.other = there.id
GROUP BY ALL
