SELECT sales_order_no AS order_no, requested_delivery_date, item_name, item_code AS sku
FROM open_report
