SELECT kind, row_key, count(DISTINCT request_id) AS n_requests,
       if(content IS NULL, 'not_found', 'indexed') AS status, n_fields, content
FROM element_requests LEFT JOIN (SELECT * FROM index_documents WHERE moment = 'before') USING (kind, row_key)
WHERE kind IN ('vertex', 'edge') AND row_key IS NOT NULL GROUP BY ALL
