-- The visible elements of the numeric graph, with their winning properties.
WITH winners AS (
    SELECT kind, row_key, e.name, arg_max_null(e.value_text, place) AS value_text
    FROM (
        SELECT kind, row_key, unnest(properties) AS e, generate_subscripts(properties, 1) AS place
        FROM numeric_elements
    )
    WHERE e.name IS NOT NULL AND coalesce(e.visibility, '') IN (FROM loader_labels)
    GROUP BY ALL
), maps AS (
    SELECT kind, row_key, map(list(name), list(value_text)) AS won FROM winners GROUP BY ALL
)
SELECT *, list_sort(coalesce(map_keys(won), [])) AS names, won['name'] AS name
FROM numeric_elements LEFT JOIN maps USING (kind, row_key)
WHERE visibility IN (FROM loader_labels)
