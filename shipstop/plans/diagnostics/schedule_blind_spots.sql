WITH pairs AS (
    SELECT order_no, sku, requested_ts, created_at, CAST(created_at AS DATE) AS created_day
    FROM typed_lines JOIN shop_lines USING (order_no, sku)
    WHERE is_cancelled AND requested_ts IS NOT NULL AND created_at IS NOT NULL
)
SELECT order_no, sku, requested_ts, created_at,
       CASE WHEN NOT EXISTS (FROM windows WHERE requested_ts BETWEEN window_start AND window_end)
                THEN 'due_uncovered'
            WHEN NOT EXISTS (FROM windows WHERE created_day BETWEEN window_start AND window_end)
                THEN 'created_uncovered'
            ELSE 'split' END AS reason
FROM pairs
WHERE NOT EXISTS (
    FROM windows
    WHERE requested_ts BETWEEN window_start AND window_end
      AND created_day BETWEEN window_start AND window_end
)
