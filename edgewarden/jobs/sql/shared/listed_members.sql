-- One row per listed member.
SELECT member_id AS id, name, pos FROM members
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY name NULLS LAST, pos NULLS LAST) = 1
