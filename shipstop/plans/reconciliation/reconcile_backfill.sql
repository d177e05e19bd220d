SELECT w.*,
       (SELECT count(*)
        FROM typed_lines JOIN shop_lines USING (order_no, sku)
        WHERE is_cancelled
          AND requested_ts BETWEEN CAST(window_start AS TIMESTAMP) AND CAST(window_end AS TIMESTAMP)
          AND CAST(created_at AS DATE) BETWEEN window_start AND window_end) AS output_length
FROM windows w
