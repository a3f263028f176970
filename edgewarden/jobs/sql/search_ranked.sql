WITH corpus AS (
    SELECT *, count(*) OVER (PARTITION BY reader) AS n, avg(len(terms)) OVER (PARTITION BY reader) AS mean_length
    FROM readable_documents
), counted AS (
    SELECT search_id, kind, row_key, n, len(terms) / mean_length AS relative_length,
           len([t FOR t IN terms IF t = term])::DOUBLE AS tf,
           count(*) OVER (PARTITION BY search_id, term)::DOUBLE AS df
    FROM (SELECT *, unnest(list_distinct(phrase)) AS term FROM searches) JOIN corpus USING (reader)
    WHERE list_contains(terms, term)
), scored AS (
    SELECT search_id, kind, row_key,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM counted GROUP BY ALL
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, kind, row_key)::INT AS place,
       kind, row_key, score
FROM scored QUALIFY place <= 10
