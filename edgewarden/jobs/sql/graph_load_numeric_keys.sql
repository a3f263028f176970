SELECT kind, row_key, id, if(dst IS NULL, NULL, src) AS src, if(src IS NULL, NULL, dst) AS dst,
       CASE WHEN (kind, row_key) IN (SELECT (kind, row_key) FROM numeric_loaded) THEN 'loaded'
            WHEN id IS NULL THEN 'rejected' ELSE 'duplicate' END AS status
FROM numeric_visible
UNION ALL
SELECT 'vertex', NULL, id, NULL, NULL, 'phantom'
FROM (SELECT unnest([src, dst]) AS id FROM numeric_loaded WHERE kind = 'edge' EXCEPT SELECT id FROM numeric_loaded)
