WITH requests AS (
    SELECT DISTINCT request_id, kind, row_key, coalesce(users.user_name, '(nobody)') AS reader
    FROM element_requests LEFT JOIN users ON users.user_name = element_requests.user_name
), found AS (
    SELECT request_id, label FROM requests JOIN elements USING (kind, row_key) JOIN grants USING (reader, visibility)
), seen AS (
    SELECT request_id, count(DISTINCT name) AS n,
           arg_max_null(value_text, place) FILTER (WHERE name = 'name') AS called
    FROM requests JOIN entries USING (kind, row_key) JOIN grants USING (reader, visibility)
    SEMI JOIN found USING (request_id) GROUP BY request_id
)
SELECT request_id, found.request_id IS NOT NULL AS found, label,
       if(found.request_id IS NULL, NULL, coalesce(n, 0))::INT AS n_properties, called AS name
FROM requests LEFT JOIN found USING (request_id) LEFT JOIN seen USING (request_id)
