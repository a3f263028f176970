WITH RECURSIVE peeled(step, src, dst, core_degree) AS (
    SELECT 0, src, dst, count(*) OVER (PARTITION BY src) FROM neighbours
    UNION ALL
    SELECT step + 1, src, dst, count(*) OVER (PARTITION BY src)
    FROM (
        SELECT * FROM peeled
        QUALIFY min(core_degree) OVER () < 4 AND core_degree >= 4 AND count(*) OVER (PARTITION BY dst) >= 4
    )
), core AS (
    SELECT DISTINCT src, core_degree FROM peeled QUALIFY min(core_degree) OVER (PARTITION BY step) >= 4
)
SELECT src AS id, count(*) AS degree, core_degree FROM core JOIN neighbours USING (src) GROUP BY ALL
