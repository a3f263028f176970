WITH seen AS (
    SELECT reader, kind, row_key, out_key, in_key FROM elements JOIN grants USING (visibility)
), sources AS (
    SELECT * FROM hits WHERE kind = 'vertex'
)
SELECT search_id, v.row_key, count(*) AS n_edges, count(DISTINCT e.out_key) AS n_sources,
       (search_id, v.row_key) IN (SELECT (search_id, row_key) FROM sources) AS is_hit
FROM sources
JOIN seen AS e ON e.reader = sources.reader AND e.out_key = sources.row_key
JOIN seen AS v ON v.reader = sources.reader AND v.kind = 'vertex' AND v.row_key = e.in_key
GROUP BY search_id, v.row_key
