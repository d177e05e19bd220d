SELECT sales_order_no AS order_no, item_code AS sku, requested_delivery_date,
       TRY_CAST(requested_delivery_date AS DATE) AS requested_date
FROM open_report
WHERE regexp_full_match(requested_delivery_date, '\d{4}-\d\d?-\d\d?')
  AND requested_date >= DATE '0001-01-01'
