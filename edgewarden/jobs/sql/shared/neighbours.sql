-- Each pair of linked members, in both directions.
SELECT src, dst FROM member_links WHERE src != dst
UNION SELECT dst, src FROM member_links WHERE src != dst
