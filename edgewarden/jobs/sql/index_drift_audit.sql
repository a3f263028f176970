SELECT kind, row_key,
       CASE WHEN count(document_id) = 0 THEN 'missing'
            WHEN n_fields IS NULL THEN 'orphaned'
            WHEN bool_or(expected.body IS DISTINCT FROM indexed.body) THEN 'stale'
            WHEN count(document_id) > 1 THEN 'duplicate' END AS drift,
       count(document_id) AS n_documents, n_fields
FROM expected_bodies expected FULL JOIN indexed_bodies indexed USING (kind, row_key)
GROUP BY kind, row_key, n_fields HAVING drift IS NOT NULL
