WITH calls (call_no, first_day, last_day, status) AS (
    VALUES (1, DATE '2021-02-01', DATE '2021-06-30', 'canceled'),
           (2, DATE '2021-03-01', DATE '2021-03-31', 'closed'),
           (3, DATE '2021-02-01', DATE '2021-06-30', 'closed'' OR ''a''=''a')
)
SELECT call_no, order_no, sku, qty_ordered
FROM calls
JOIN shop_orders USING (status)
LEFT JOIN sales_order_item ON order_id = entity_id
WHERE CAST(created_at AS DATE) BETWEEN first_day AND last_day
