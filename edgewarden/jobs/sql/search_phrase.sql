WITH placed AS (
    SELECT search_id, kind, row_key, name, place, phrase,
           unnest(terms) AS term, generate_subscripts(terms, 1) AS position
    FROM searches JOIN readable_terms USING (reader)
    WHERE list_has_all(terms, phrase)
), starts AS (
    SELECT * FROM placed
    QUALIFY phrase = list(term) OVER (
        PARTITION BY search_id, kind, row_key, place
        ORDER BY position ROWS BETWEEN CURRENT ROW AND len(phrase) - 1 FOLLOWING
    )
)
SELECT search_id, kind, row_key, name, count(*) AS n_occurrences FROM starts GROUP BY ALL
