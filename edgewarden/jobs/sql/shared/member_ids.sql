-- The vertices of the collaboration graph.
SELECT member_id AS id FROM members UNION SELECT unnest([src, dst]) FROM member_links
