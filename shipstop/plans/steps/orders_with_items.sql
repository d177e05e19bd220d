SELECT entity_id, order_no, sku, qty_ordered
FROM shop_orders LEFT JOIN sales_order_item ON order_id = entity_id
