SELECT *, false AS is_default FROM listed_members
UNION ALL
SELECT id, 'John Doe', 'Missing', true FROM member_ids ANTI JOIN listed_members USING (id)
