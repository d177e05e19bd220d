SELECT site_id, order_no, requested_ts, item_name, sku,
       CAST(requested_ts AS DATE) AS requested_date, item_qty_refunded
FROM page_lines
JOIN latest_pulls USING (site_id, pulled_at)
JOIN shop_lines USING (order_no, sku)
WHERE is_selected AND requested_ts BETWEEN TIMESTAMP '2021-02-01' AND TIMESTAMP '2021-06-30'
