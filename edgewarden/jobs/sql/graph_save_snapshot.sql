SELECT kind, row_key, saved.visibility, name, value_text, won.stored_visibility AS property_visibility
FROM (
    SELECT kind, row_key, visibility FROM root_vertices WHERE row_key IS NOT NULL
    UNION ALL SELECT kind, row_key, visibility FROM root_edges
) AS saved
LEFT JOIN (SELECT * FROM root_entries WHERE wins) AS won USING (kind, row_key)
