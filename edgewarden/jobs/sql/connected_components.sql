SELECT * FROM member_components
