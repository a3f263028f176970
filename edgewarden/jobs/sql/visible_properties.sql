SELECT kind, row_key, place, name, prop_key, value_type, value_text, visibility,
       place = max(place) OVER (PARTITION BY kind, row_key, name) AS wins
FROM entries
WHERE visibility IN (FROM loader_labels) AND element_visibility IN (FROM loader_labels)
