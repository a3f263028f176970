WITH versions AS (
    SELECT kind, id::VARCHAR AS element, 'store' AS leader, NULL::BIGINT AS src, NULL::BIGINT AS dst,
           label, names, name, written_at
    FROM root_vertices WHERE row_key IS NOT NULL
    UNION ALL SELECT kind, row_key, 'store', src, dst, label, names, name, written_at FROM root_edges
    UNION ALL SELECT kind, coalesce(id::VARCHAR, row_key), 'numeric', src, dst, label, names, name, written_at
    FROM numeric_loaded
)
SELECT kind, element, leader, lead(leader) OVER newest IS NOT NULL AS in_both, src, dst, label,
       list_unique(list_concat(names, lead(names) OVER newest))::INT AS n_properties,
       if(list_contains(names, 'name'), name, lead(name) OVER newest) AS name
FROM versions
WINDOW newest AS (PARTITION BY kind, element ORDER BY written_at DESC, leader DESC)
QUALIFY row_number() OVER newest = 1
