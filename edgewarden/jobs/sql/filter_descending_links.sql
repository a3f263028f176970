SELECT src, dst, relation, weight::DOUBLE AS weight FROM member_links WHERE src > dst
