WITH RECURSIVE parents AS (
    SELECT DISTINCT src, dst FROM root_edges WHERE label = 'unit_of'
), walk(id, ancestor, depth) USING KEY (id, ancestor) AS (
    SELECT src, dst, 1 FROM parents
    UNION ALL
    SELECT DISTINCT walk.id, dst, walk.depth + 1
    FROM walk JOIN parents ON src = walk.ancestor
    LEFT JOIN recurring.walk AS known ON known.id = walk.id AND known.ancestor = dst
    WHERE known.id IS NULL
)
SELECT *, ancestor NOT IN (SELECT src FROM parents) AS is_top FROM walk
