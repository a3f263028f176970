-- The store after the change log.
SELECT * FROM elements ANTI JOIN deciding USING (kind, row_key)
UNION ALL BY NAME
SELECT kind, row_key, change_id, visibility, properties, changed_at AS written_at,
       if(kind = 'vertex', long_id, NULL) AS long_id, if(kind = 'edge', label, NULL) AS label,
       if(kind = 'edge', out_key, NULL) AS out_key, if(kind = 'edge', in_key, NULL) AS in_key
FROM deciding WHERE op = 'put'
