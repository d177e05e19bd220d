SELECT entity_id, order_no, status, updated_at,
       (SELECT count(*) FROM open_report WHERE sales_order_no = order_no) AS open_rows
FROM shop_orders
WHERE is_cancelled
  AND updated_at BETWEEN (SELECT min(changed_at) FROM changes)
                     AND (SELECT max(changed_at) FROM changes)
  AND entity_id NOT IN (SELECT entity_id
                        FROM changes
                        WHERE status IN ('canceled', 'closed') AND change_type <> 'delete')
