SELECT change_id, entity_id, increment_id, lag(changed_at) OVER in_order AS cancelled_at,
       changed_at AS reopened_at
FROM changes
WINDOW in_order AS (PARTITION BY entity_id ORDER BY changed_at, change_id)
QUALIFY status IN ('pending', 'processing', 'holded')
    AND lag(status) OVER in_order IN ('canceled', 'closed')
