SELECT kind, if(kind = 'vertex', id::VARCHAR, row_key) AS row_key, property AS name, label, out_key, in_key,
       visibility, won[property] AS value_text, if(property IS NULL, NULL, '') AS property_visibility
FROM (SELECT *, unnest(if(kind = 'edge' AND len(names) > 0, names, [NULL])) AS property FROM numeric_loaded)
