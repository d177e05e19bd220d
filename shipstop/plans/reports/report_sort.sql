SELECT row_number() OVER (
           ORDER BY sku NULLS FIRST, requested_ts DESC NULLS LAST, order_no NULLS FIRST,
                    item_name NULLS FIRST
       ) AS row_no,
       sku, requested_ts, order_no, item_name
FROM typed_lines
