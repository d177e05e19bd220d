SELECT site_id, pulled_at, page_num, record_no, order_no AS sales_order_no,
       due_text AS requested_delivery_date, item_name, sku AS item_code
FROM page_lines
