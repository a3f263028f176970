SELECT * FROM member_components WHERE id IN (SELECT unnest([src, dst]) FROM member_links)
