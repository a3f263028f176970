SELECT row_key, id, len(names)::INT AS n_properties,
       coalesce(array_to_string([concat_ws('=', n, won[n]) FOR n IN names], chr(10)), '') AS property_text
FROM numeric_visible WHERE id IS NOT NULL
