WITH kept AS (
    SELECT kind, row_key, min(document_id) AS document_id
    FROM expected_bodies expected JOIN indexed_bodies indexed USING (kind, row_key)
    WHERE expected.body IS NOT DISTINCT FROM indexed.body GROUP BY ALL
)
SELECT 'delete' AS action, kind, row_key, document_id, NULL::INT AS n_fields, NULL AS content
FROM indexed_bodies ANTI JOIN kept USING (document_id)
UNION ALL
SELECT 'put', kind, row_key, NULL, n_fields, content FROM expected_bodies ANTI JOIN kept USING (kind, row_key)
