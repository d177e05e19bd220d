SELECT row_number() OVER (
           ORDER BY order_no, requested_ts, item_name NULLS FIRST, sku,
                    item_qty_refunded NULLS FIRST
       ) - 1 AS "index",
       *
FROM conflicts
