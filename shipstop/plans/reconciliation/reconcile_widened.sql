SELECT order_no, requested_ts, item_name, sku, requested_date, item_qty_refunded,
       requested_ts > TIMESTAMP '2021-06-30' AS needs_end_day,
       created_at < TIMESTAMP '2021-02-01' AS needs_lookback,
       NOT is_cancelled AS needs_lenient_status
FROM typed_lines JOIN shop_lines USING (order_no, sku)
WHERE requested_date BETWEEN DATE '2021-02-01' AND DATE '2021-06-30'
  AND CAST(created_at AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
  AND lower(rtrim(status, ' ')) IN ('canceled', 'closed')
