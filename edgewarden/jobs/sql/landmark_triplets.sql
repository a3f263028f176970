SELECT src, dst, count(*) AS n_links, s.hops AS src_hops, d.hops AS dst_hops,
       coalesce(s.hops > d.hops, false) AS leads_closer
FROM member_links JOIN member_hops AS s ON s.id = src JOIN member_hops AS d ON d.id = dst
GROUP BY ALL
