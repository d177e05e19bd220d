WITH items AS (
    SELECT s.*,
           (SELECT min(requested_ts) FROM due_lines d
            WHERE d.order_no = s.order_no AND d.sku = s.sku) AS due
    FROM shop_lines s
    WHERE is_selected
)
SELECT entity_id, order_no, status,
       string_agg(DISTINCT sku, '|' ORDER BY sku) FILTER (due IS NOT NULL) AS skus,
       min(due) AS first_due,
       CAST(coalesce(sum(item_qty_refunded) FILTER (due IS NOT NULL), 0) AS BIGINT) AS qty,
       count(due) = count(*) AS whole_order
FROM items
GROUP BY entity_id, order_no, status
HAVING count(due) > 0
