SELECT dst AS id, count(*) AS n_followers, avg(s.age) AS mean_age,
       first(src ORDER BY s.age DESC, src) FILTER (WHERE s.age IS NOT NULL) AS oldest_id,
       if(d.age IS NULL, NULL, count(*) FILTER (WHERE s.age > d.age)) AS n_older
FROM (SELECT DISTINCT src, dst FROM root_edges WHERE label = 'follows' AND src != dst)
JOIN root_vertices AS s ON s.id = src JOIN root_vertices AS d ON d.id = dst
GROUP BY dst, d.age
