SELECT window_start, window_end,
       NOT EXISTS (
           FROM shop_orders
           WHERE is_cancelled AND CAST(created_at AS DATE) BETWEEN window_start AND window_end
       ) AS shop_empty,
       NOT EXISTS (
           FROM typed_lines
           WHERE requested_ts BETWEEN CAST(window_start AS TIMESTAMP)
                                  AND CAST(window_end AS TIMESTAMP)
       ) AS warehouse_empty
FROM windows
