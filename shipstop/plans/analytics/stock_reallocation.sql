WITH kinds AS (
    SELECT sku, order_no, requested_ts,
           CASE WHEN EXISTS (FROM shop_orders o WHERE o.order_no = l.order_no AND is_cancelled)
                    THEN 'freed'
                WHEN EXISTS (FROM shop_orders o
                             WHERE o.order_no = l.order_no AND status = 'processing')
                    THEN 'waiting' END AS kind
    FROM typed_lines l
    WHERE requested_ts IS NOT NULL
),
queues AS (
    SELECT *, row_number() OVER (PARTITION BY sku, kind ORDER BY requested_ts, order_no) AS line_no
    FROM kinds
)
SELECT sku, line_no, freed.order_no AS from_order_no, waiting.order_no AS to_order_no,
       waiting.requested_ts AS to_requested_ts
FROM queues freed JOIN queues waiting USING (sku, line_no)
WHERE freed.kind = 'freed' AND waiting.kind = 'waiting'
