SELECT 'Open + Refunded 2021-02-01 - 2021-06-30.csv' AS csv_name,
       nullif(order_no, '') AS order_no, requested_ts, nullif(item_name, '') AS item_name,
       nullif(sku, '') AS sku, requested_date, item_qty_refunded
FROM conflicts
