-- All terms that a reader sees in an element.
SELECT reader, kind, row_key, flatten(list(terms)) AS terms FROM readable_terms GROUP BY ALL
