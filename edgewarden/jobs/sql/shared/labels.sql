-- Every visibility text in any table.
SELECT DISTINCT coalesce(unnest(list_append([e.visibility FOR e IN properties], visibility)), '') AS visibility
FROM (
    SELECT visibility, properties FROM elements
    UNION ALL SELECT visibility, properties FROM numeric_elements
    UNION ALL SELECT visibility, properties FROM store_changes
)
