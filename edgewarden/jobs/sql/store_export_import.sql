SELECT kind, row_key,
       if(place IS NULL, 0, row_number() OVER (PARTITION BY kind, row_key ORDER BY place))::INT AS place,
       coalesce(long_id, out_long_id) AS id, in_long_id AS dst, elements.stored_visibility AS visibility,
       written_at, name, prop_key, value_text, entries.stored_visibility AS entry_visibility
FROM elements LEFT JOIN entries USING (kind, row_key)
