SELECT order_no, sku, requested_ts,
       CASE WHEN requested_ts IS NULL THEN 'unreadable_time'
            WHEN requested_ts NOT BETWEEN TIMESTAMP '2021-02-01' AND TIMESTAMP '2021-06-30'
                THEN 'due_outside'
            WHEN order_no IS NULL OR sku IS NULL THEN 'null_key'
            WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_no = l.order_no)
                THEN 'unknown_order'
            WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_no = l.order_no AND is_cancelled)
                THEN 'not_cancelled'
            WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_no = l.order_no AND is_selected)
                THEN 'created_outside'
            WHEN NOT EXISTS (FROM shop_lines s
                             WHERE s.order_no = l.order_no AND s.sku = l.sku AND is_selected)
                THEN 'unknown_sku'
            ELSE 'conflict' END AS outcome
FROM typed_lines l
