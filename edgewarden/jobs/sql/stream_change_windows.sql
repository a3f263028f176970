SELECT date_trunc('hour', changed_at) AS window_start, kind,
       count(*) FILTER (WHERE op = 'put' AND NOT is_late) AS n_puts,
       count(*) FILTER (WHERE op = 'delete' AND NOT is_late) AS n_deletes,
       count(DISTINCT row_key) FILTER (WHERE NOT is_late) AS n_elements,
       count(*) FILTER (WHERE is_late) AS n_late
FROM (SELECT *, logged_at > changed_at + INTERVAL 24 HOUR AS is_late FROM changes WHERE status = 'accepted')
GROUP BY ALL
