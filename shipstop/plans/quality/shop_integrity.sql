SELECT problem, order_id, count(*) AS row_count
FROM (
    SELECT 'no_items' AS problem, entity_id AS order_id
    FROM sales_order WHERE NOT EXISTS (FROM sales_order_item i WHERE i.order_id = entity_id)
    UNION ALL
    SELECT 'missing_number', entity_id FROM sales_order WHERE coalesce(increment_id, '') = ''
    UNION ALL
    SELECT 'shared_number', entity_id
    FROM sales_order WHERE increment_id <> '' QUALIFY count(*) OVER (PARTITION BY increment_id) > 1
    UNION ALL
    SELECT 'missing_created_at', entity_id FROM sales_order WHERE created_at IS NULL
    UNION ALL
    SELECT 'missing_status', entity_id FROM sales_order WHERE status IS NULL
    UNION ALL
    SELECT 'orphan_items', order_id
    FROM sales_order_item WHERE NOT EXISTS (FROM sales_order WHERE entity_id = order_id)
    UNION ALL
    SELECT 'missing_sku', order_id FROM sales_order_item WHERE coalesce(sku, '') = ''
    UNION ALL
    SELECT 'bad_quantity', order_id FROM sales_order_item WHERE coalesce(qty_ordered, 0) < 1
    UNION ALL
    SELECT 'fractional_quantity', order_id FROM sales_order_item WHERE qty_ordered % 1 <> 0
)
GROUP BY problem, order_id
