WITH RECURSIVE same AS (
    SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM root_edges WHERE label = 'same_as'
), joined(id, other) AS (
    SELECT unnest([src, dst]), unnest([src, dst]) FROM root_edges
    UNION SELECT id, b FROM joined JOIN same ON a = other
), entities AS (
    SELECT id, min(other) AS entity, count(DISTINCT other) AS size FROM joined GROUP BY id
)
SELECT s.entity AS src, d.entity AS dst, label, count(*) AS n_edges, s.size AS src_size, d.size AS dst_size
FROM root_edges AS e JOIN entities AS s ON s.id = e.src JOIN entities AS d ON d.id = e.dst
WHERE label != 'same_as' GROUP BY ALL
