SELECT order_no, sku, CAST(trunc(qty_ordered) AS BIGINT) AS item_qty_refunded
FROM shop_orders LEFT JOIN sales_order_item ON order_id = entity_id
WHERE is_selected
