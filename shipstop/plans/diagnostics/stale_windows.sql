SELECT window_start, window_end, count(requested_ts) AS conflicts, last_run_at,
       max(updated_at) AS last_change_at,
       coalesce(last_change_at > last_run_at, false) AS stale
FROM (SELECT window_start, window_end, max(submitted_at) AS last_run_at
      FROM parsed_requests
      WHERE csv_name IS NOT NULL
      GROUP BY ALL)
LEFT JOIN (SELECT * FROM typed_lines JOIN shop_lines USING (order_no, sku) WHERE is_cancelled)
  ON requested_ts BETWEEN CAST(window_start AS TIMESTAMP) AND CAST(window_end AS TIMESTAMP)
 AND CAST(created_at AS DATE) BETWEEN window_start AND window_end
GROUP BY window_start, window_end, last_run_at
