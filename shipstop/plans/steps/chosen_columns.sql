SELECT order_no, requested_ts, sku FROM typed_lines
