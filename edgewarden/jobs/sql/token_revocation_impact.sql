WITH parts AS (
    SELECT kind AS part, visibility AS outer_label, '' AS own_label, count(*) AS n FROM elements GROUP BY ALL
    UNION ALL SELECT 'entry', element_visibility, visibility, count(*) FROM entries GROUP BY ALL
), seen AS (
    SELECT a.reader, parts.*, unnest([outer_label, own_label]) AS visibility
    FROM parts JOIN grants AS a ON a.visibility = outer_label
    JOIN grants AS b ON b.visibility = own_label AND b.reader = a.reader
), lost AS (
    SELECT DISTINCT reader AS user_name, without AS token, part, outer_label, own_label, n
    FROM seen JOIN verdicts USING (reader, visibility) WHERE verdict = 'F'
)
SELECT user_name, token, sum(if(part = 'vertex', n, 0))::BIGINT AS lost_vertices,
       sum(if(part = 'edge', n, 0))::BIGINT AS lost_edges, sum(if(part = 'entry', n, 0))::BIGINT AS lost_entries
FROM (SELECT user_name, unnest(tokens) AS token FROM users) LEFT JOIN lost USING (user_name, token)
GROUP BY ALL
