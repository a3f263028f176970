SELECT c.change_id, c.row_key, c.label, s.type AS src_type, s.name AS src_name, d.type AS dst_type,
       d.name AS dst_name, s.row_key IS NOT NULL AND d.row_key IS NOT NULL AS both_found
FROM changes AS c
LEFT JOIN root_elements AS s ON s.kind = 'vertex' AND s.row_key = c.out_key
LEFT JOIN root_elements AS d ON d.kind = 'vertex' AND d.row_key = c.in_key
WHERE status = 'accepted' AND c.kind = 'edge' AND op = 'put' AND c.visibility IN (FROM root_labels)
