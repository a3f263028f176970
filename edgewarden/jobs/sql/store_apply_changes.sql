SELECT kind, row_key,
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN (kind, row_key) IN (SELECT (kind, row_key) FROM elements) THEN 'updated'
            ELSE 'inserted' END AS origin,
       long_id, label, out_key, in_key, visibility,
       coalesce(len([e FOR e IN properties IF e.name IS NOT NULL]), 0)::INT AS n_entries, written_at
FROM changed_elements
