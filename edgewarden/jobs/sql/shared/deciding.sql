-- Each changed element's last well-formed change.
SELECT * FROM changes WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY kind, row_key ORDER BY changed_at DESC, change_id DESC) = 1
