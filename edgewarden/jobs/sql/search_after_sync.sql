WITH fields AS (
    SELECT kind, row_key, change_id, visibility, unnest(fields) AS field
    FROM index_documents WHERE moment = 'after'
), indexed AS (
    SELECT *, lower(unnest(regexp_extract_all(field[2], '[\p{L}\p{N}]+'))) AS term FROM fields
)
SELECT search_id, kind, row_key, count(*) AS n_hits, change_id
FROM (SELECT *, unnest(list_distinct(phrase)) AS term FROM searches) AS asked
JOIN indexed USING (term)
JOIN grants AS own ON own.reader = asked.reader AND own.visibility = field[3]
JOIN grants AS element ON element.reader = asked.reader AND element.visibility = indexed.visibility
GROUP BY search_id, phrase, kind, row_key, change_id HAVING count(DISTINCT term) = list_unique(phrase)
