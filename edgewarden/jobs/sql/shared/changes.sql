-- Each logged change once, with its status.
SELECT DISTINCT ON (change_id) * REPLACE (coalesce(visibility, '') AS visibility),
       CASE WHEN kind IS NULL OR kind NOT IN ('vertex', 'edge') THEN 'bad_kind'
            WHEN op IS NULL OR op NOT IN ('put', 'delete') THEN 'bad_op'
            WHEN row_key IS NULL THEN 'no_key'
            WHEN kind = 'edge' AND op = 'put' AND label || out_key || in_key IS NULL THEN 'bad_edge'
            ELSE 'accepted' END AS status
FROM store_changes
