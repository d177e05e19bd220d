SELECT site_id, pulled_at, page_num, record_no, response_id, order_no, requested_ts, item_name, sku
FROM page_lines
