SELECT entity_id, change_id, changed_at, increment_id, status,
       coalesce(status IN ('canceled', 'closed'), false) AS cancelled
FROM latest_changes
WHERE change_type <> 'delete'
