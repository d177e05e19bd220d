SELECT change_id, changed_at, order_no, sku, requested_ts
FROM changes JOIN typed_lines ON order_no = increment_id
WHERE status IN ('canceled', 'closed') AND change_type <> 'delete'
  AND requested_ts BETWEEN changed_at - INTERVAL 7 DAY AND changed_at + INTERVAL 30 DAY
