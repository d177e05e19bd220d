SELECT order_no, requested_ts, item_name, sku, requested_date FROM typed_lines
