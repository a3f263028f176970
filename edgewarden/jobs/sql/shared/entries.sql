-- Every property entry of the store, with its place in the stored list.
SELECT kind, row_key, element_visibility, place::INT AS place,
       e.name, e.prop_key, e.value_type, e.value_text,
       coalesce(e.visibility, '') AS visibility, e.visibility AS stored_visibility
FROM (
    SELECT kind, row_key, visibility AS element_visibility,
           unnest(properties) AS e, generate_subscripts(properties, 1) AS place
    FROM elements
)
WHERE e.name IS NOT NULL
