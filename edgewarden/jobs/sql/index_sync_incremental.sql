WITH bodies AS (
    SELECT moment, kind, row_key, n_fields, (visibility, label, out_key, in_key, fields) AS body FROM index_documents
)
SELECT kind, row_key,
       CASE WHEN was.moment IS NULL THEN 'add' WHEN now.moment IS NULL THEN 'delete' ELSE 'update' END AS action,
       change_id, now.n_fields
FROM (SELECT * FROM bodies WHERE moment = 'before') AS was
FULL JOIN (SELECT * FROM bodies WHERE moment = 'after') AS now USING (kind, row_key)
JOIN deciding USING (kind, row_key)
WHERE was.body IS DISTINCT FROM now.body
