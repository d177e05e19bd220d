WITH warehouse AS (
    SELECT order_no, sku, count(*) AS lines FROM due_lines GROUP BY ALL
),
shop AS (
    SELECT order_no, sku, count(*) AS items, sum(item_qty_refunded) AS qty
    FROM shop_lines
    WHERE is_selected
    GROUP BY ALL
)
SELECT order_no, sku,
       coalesce(lines, 0) AS open_rows,
       coalesce(items, 0) AS shop_rows,
       coalesce(lines * items, 0) AS result_rows,
       CAST(coalesce(qty, 0) AS BIGINT) AS shop_qty,
       CASE WHEN items IS NULL THEN 'warehouse_only'
            WHEN lines IS NULL THEN 'shop_only'
            ELSE 'both' END AS side
FROM warehouse FULL JOIN shop USING (order_no, sku)
WHERE order_no IS NOT NULL AND sku IS NOT NULL
