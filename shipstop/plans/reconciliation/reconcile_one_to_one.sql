WITH warehouse AS (
    SELECT order_no, sku, requested_ts,
           row_number() OVER (PARTITION BY order_no, sku ORDER BY requested_ts) AS line_no
    FROM due_lines SEMI JOIN conflicts USING (order_no, sku)
),
shop AS (
    SELECT order_no, sku, entity_id, item_qty_refunded,
           row_number() OVER (PARTITION BY order_no, sku
                              ORDER BY qty_ordered DESC NULLS LAST) AS line_no
    FROM shop_lines SEMI JOIN conflicts USING (order_no, sku)
    WHERE is_selected
)
SELECT order_no, sku, line_no, requested_ts, item_qty_refunded,
       CASE WHEN entity_id IS NULL THEN 'extra_warehouse'
            WHEN requested_ts IS NULL THEN 'extra_shop'
            ELSE 'paired' END AS pairing
FROM warehouse FULL JOIN shop USING (order_no, sku, line_no)
