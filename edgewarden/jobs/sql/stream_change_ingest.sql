SELECT change_id, kind, op, row_key, status, logged_at > changed_at + INTERVAL 1 HOUR AS is_late FROM changes
