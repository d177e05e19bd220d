WITH versions AS (
    SELECT false AS is_after, entity_id, increment_id, status FROM sales_order
    UNION ALL
    SELECT true, entity_id, increment_id, status FROM merged_orders
)
SELECT entity_id, sku, last(increment_id ORDER BY is_after) AS order_no,
       CASE WHEN bool_and(is_after) THEN 'new'
            WHEN bool_or(is_after) THEN 'standing'
            ELSE 'cleared' END AS case_state
FROM versions JOIN sales_order_item ON order_id = entity_id
WHERE status IN ('canceled', 'closed')
  AND EXISTS (FROM open_report WHERE sales_order_no = increment_id AND item_code = sku)
GROUP BY entity_id, sku
