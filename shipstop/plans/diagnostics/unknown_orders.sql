SELECT order_no, count(*) AS open_rows, min(requested_ts) AS first_due,
       EXISTS (FROM sales_order_copy WHERE increment_id = order_no) AS in_copy,
       EXISTS (FROM order_changes WHERE increment_id = order_no) AS in_changes
FROM typed_lines
WHERE order_no IS NOT NULL AND NOT EXISTS (FROM sales_order WHERE increment_id = order_no)
GROUP BY order_no
