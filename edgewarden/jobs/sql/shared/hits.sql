-- The elements that hold every term of a search.
SELECT search_id, reader, kind, row_key, len([t FOR t IN terms IF list_contains(phrase, t)]) AS n_hits
FROM searches JOIN readable_documents USING (reader)
WHERE list_has_all(terms, phrase)
