SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY id, dst, row_key)::INT AS place, id, dst, row_key,
       coalesce(array_to_string(list_sort(names), ','), '') AS property_names,
       count(*) OVER (PARTITION BY kind) AS total
FROM (
    SELECT kind, id, NULL::BIGINT AS dst, row_key, names FROM root_vertices
    UNION ALL SELECT kind, src, dst, row_key, names FROM root_edges
)
QUALIFY place <= 20
