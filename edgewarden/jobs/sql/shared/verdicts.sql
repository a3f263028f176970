-- Each label for each reader: T if true, F if false, anything else if malformed. The label is read
-- from left to right, and every closing parenthesis replaces its group by one letter.
WITH readers AS (
    SELECT user_name AS reader, '' AS without, tokens FROM users
    UNION ALL SELECT '(nobody)', '', []
    UNION ALL SELECT '(loader)', '', ['vis22', 'vis1']
    UNION ALL SELECT user_name, unnest(tokens), tokens FROM users
), symbols AS (
    SELECT reader, without, visibility, [
        CASE WHEN s IN ('&', '|', '(', ')') THEN s
             WHEN s NOT SIMILAR TO '[A-Za-z0-9_:./-]+' THEN '?'
             WHEN list_contains(tokens, s) AND s != without THEN 'T'
             ELSE 'F' END
        FOR s IN parts
    ] AS letters
    FROM readers, (
        SELECT *, regexp_extract_all('(' || visibility || ')', '(?s)[A-Za-z0-9_:./-]+|.') AS parts
        FROM labels
    )
    WHERE without = '' OR list_contains(parts, without)
)
SELECT reader, without, visibility, if(visibility = '', 'T', list_reduce(letters, lambda read, s:
    CASE WHEN s != ')' THEN read || s
         WHEN NOT regexp_matches(read, '\([TF]((&[TF])*|(\|[TF])*)$') THEN '?'
         ELSE regexp_replace(read, '\([^(]*$', if(regexp_matches(read, '(\([T&]+|(T\||\|T)[TF|]*)$'), 'T', 'F'))
    END)) AS verdict
FROM symbols
