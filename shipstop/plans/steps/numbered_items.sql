SELECT order_no, sku, qty_ordered FROM shop_lines
