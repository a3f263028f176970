-- The smallest id that each member is joined to.
WITH RECURSIVE joined(id, component) USING KEY (id) AS (
    SELECT id, id FROM member_ids
    UNION ALL
    SELECT dst, min(joined.component)
    FROM joined JOIN neighbours ON src = joined.id JOIN recurring.joined AS known ON known.id = dst
    WHERE joined.component < known.component GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM joined
