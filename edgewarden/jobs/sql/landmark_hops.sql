SELECT * FROM member_hops
