SELECT order_no, requested_ts, item_name, sku, requested_date, item_qty_refunded, status
FROM typed_lines JOIN shop_lines USING (order_no, sku)
