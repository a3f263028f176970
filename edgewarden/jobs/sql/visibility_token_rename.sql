WITH renamed AS (
    SELECT visibility, array_to_string([if(s = 'vis1', 'internal', s) FOR s IN parts], '') AS afterwards
    FROM (SELECT *, regexp_extract_all(visibility, '[^&|()]+|.') AS parts FROM valid_labels)
    WHERE list_contains(parts, 'vis1')
), altered AS (
    SELECT kind, row_key, count(*) AS n FROM entries SEMI JOIN renamed USING (visibility) GROUP BY ALL
)
SELECT kind, row_key, coalesce(afterwards, visibility) AS visibility,
       afterwards IS NOT NULL AS element_changed, coalesce(n, 0)::INT AS n_entries_changed
FROM elements LEFT JOIN renamed USING (visibility) LEFT JOIN altered USING (kind, row_key)
WHERE afterwards IS NOT NULL OR n > 0
