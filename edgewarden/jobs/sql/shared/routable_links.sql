-- The links that routes may use, with their lengths.
SELECT src, dst, min(coalesce(weight, 1))::DOUBLE AS length
FROM member_links WHERE coalesce(weight, 1) >= 0 GROUP BY ALL
