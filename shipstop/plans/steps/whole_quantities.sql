SELECT order_id AS entity_id, sku, qty_ordered,
       CAST(trunc(qty_ordered) AS BIGINT) AS item_qty_refunded
FROM sales_order_item
