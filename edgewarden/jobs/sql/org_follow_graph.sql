WITH orgs AS (
    SELECT src AS id, last(dst ORDER BY written_at, row_key) AS org
    FROM root_edges WHERE label = 'member_of' GROUP BY src
)
SELECT s.org AS src_org, d.org AS dst_org, count(*) AS n_edges, count(DISTINCT src) AS n_followers,
       count(*) / sum(count(*)) OVER (PARTITION BY s.org) AS share
FROM root_edges JOIN orgs AS s ON s.id = src JOIN orgs AS d ON d.id = dst
WHERE label = 'follows' GROUP BY s.org, d.org
