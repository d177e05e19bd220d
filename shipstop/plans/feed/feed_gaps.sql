SELECT change_id + 1 AS first_missing,
       lead(change_id) OVER in_order - 1 AS last_missing,
       last_missing - change_id AS missing_changes,
       changed_at AS made_after,
       lead(changed_at) OVER in_order AS made_before
FROM changes
WINDOW in_order AS (ORDER BY change_id)
QUALIFY missing_changes > 0
