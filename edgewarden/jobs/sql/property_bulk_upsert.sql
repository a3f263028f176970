WITH winners AS (
    SELECT * FROM property_updates WHERE kind IN ('vertex', 'edge') AND row_key || name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, row_key, name ORDER BY updated_at DESC, update_id DESC) = 1
), sizes AS (
    SELECT kind, row_key, count(*)::INT AS n_entries
    FROM (
        SELECT kind, row_key FROM entries ANTI JOIN winners USING (kind, row_key, name)
        UNION ALL SELECT kind, row_key FROM winners SEMI JOIN elements USING (kind, row_key)
    )
    GROUP BY ALL
)
SELECT kind, row_key, name, update_id, prop_key, value_text, coalesce(visibility, '') AS visibility,
       CASE WHEN n_entries IS NULL THEN 'no_element'
            WHEN (kind, row_key, name) IN (SELECT (kind, row_key, name) FROM entries) THEN 'replaced'
            ELSE 'added' END AS action,
       n_entries
FROM winners LEFT JOIN sizes USING (kind, row_key)
