SELECT site_id, pulled_at,
       count(record_no) AS open_rows,
       count(*) FILTER (since <= pulled_at) AS stuck_rows,
       count(DISTINCT order_no) FILTER (since <= pulled_at) AS stuck_orders,
       max(date_sub('second', since, pulled_at)) FILTER (since <= pulled_at) AS longest_wait_s
FROM latest_pulls
LEFT JOIN page_lines USING (site_id, pulled_at)
LEFT JOIN (SELECT order_no, min(updated_at) AS since
           FROM shop_orders
           WHERE is_cancelled
           GROUP BY order_no) USING (order_no)
GROUP BY site_id, pulled_at
