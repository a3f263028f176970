-- Root's index documents, before and after the change log.
WITH versions AS (
    SELECT 'before' AS moment, * FROM elements
    UNION ALL BY NAME SELECT 'after' AS moment, * FROM changed_elements
), fields AS (
    SELECT moment, kind, row_key, count(*) AS n,
           list((e.name, e.value_text, coalesce(e.visibility, '')) ORDER BY place) AS fields,
           string_agg(e.name || '=' || e.value_text, chr(10) ORDER BY place) AS lines
    FROM (
        SELECT moment, kind, row_key, unnest(properties) AS e, generate_subscripts(properties, 1) AS place
        FROM versions
    )
    WHERE e.name || e.value_text IS NOT NULL AND coalesce(e.visibility, '') IN (FROM root_labels)
    GROUP BY ALL
)
SELECT *, coalesce(n, 0)::INT AS n_fields, coalesce(lines, '') AS content
FROM versions LEFT JOIN fields USING (moment, kind, row_key)
WHERE visibility IN (FROM root_labels)
