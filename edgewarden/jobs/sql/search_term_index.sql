WITH indexed AS (
    SELECT *, lower(unnest(regexp_extract_all(value_text, '[\p{L}\p{N}]+'))) AS term FROM root_entries
)
SELECT search_id, kind, row_key, count(*) AS n_hits
FROM (SELECT *, unnest(list_distinct(phrase)) AS term FROM searches) AS asked
JOIN indexed USING (term)
JOIN grants AS own ON own.reader = asked.reader AND own.visibility = indexed.visibility
JOIN grants AS element ON element.reader = asked.reader AND element.visibility = element_visibility
GROUP BY search_id, phrase, kind, row_key HAVING count(DISTINCT term) = list_unique(phrase)
