WITH published (first_day, last_day, statuses) AS (
    VALUES (DATE '2021-04-01', DATE '2021-04-30', ['canceled', 'closed']),
           (DATE '2021-05-01', DATE '2021-05-31', ['canceled']),
           (DATE '2021-06-01', DATE '2021-06-30', ['canceled', 'closed'])
)
SELECT 'Open + Refunded ' || first_day || ' - ' || last_day || '.csv' AS csv_name,
       nullif(order_no, '') AS order_no, requested_ts, nullif(item_name, '') AS item_name,
       nullif(sku, '') AS sku, requested_date, item_qty_refunded
FROM typed_lines
JOIN shop_lines USING (order_no, sku)
JOIN published
  ON requested_ts BETWEEN CAST(first_day AS TIMESTAMP) AND CAST(last_day AS TIMESTAMP)
 AND CAST(created_at AS DATE) BETWEEN first_day AND last_day
WHERE list_contains(statuses, status)
