SELECT order_no, sku, requested_ts FROM due_lines
