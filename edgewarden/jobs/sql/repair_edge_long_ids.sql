SELECT e.row_key, coalesce(s.long_id, e.out_long_id) AS out_long_id, coalesce(d.long_id, e.in_long_id) AS in_long_id,
       if(e.out_long_id IS NULL AND s.long_id IS NOT NULL, 1, 0)
           + if(e.in_long_id IS NULL AND d.long_id IS NOT NULL, 1, 0) AS n_filled,
       if(e.out_long_id != s.long_id, 1, 0) + if(e.in_long_id != d.long_id, 1, 0) AS n_corrected,
       coalesce(s.long_id, e.out_long_id) IS NOT NULL AND coalesce(d.long_id, e.in_long_id) IS NOT NULL AS loadable
FROM store_edges AS e
LEFT JOIN store_vertices AS s ON s.row_key = out_key LEFT JOIN store_vertices AS d ON d.row_key = in_key
WHERE n_filled + n_corrected > 0
