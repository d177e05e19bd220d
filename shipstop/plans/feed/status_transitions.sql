SELECT from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT entity_id) AS order_count
FROM (SELECT *,
             lag(status) OVER in_order AS from_status,
             lag(change_type) OVER in_order AS from_type
      FROM changes
      WINDOW in_order AS (PARTITION BY entity_id ORDER BY changed_at, change_id))
WHERE from_type <> 'delete' AND change_type <> 'delete' AND from_status IS DISTINCT FROM status
GROUP BY ALL
