SELECT entity_id, sku, order_no, count(*) AS item_rows,
       CAST(coalesce(sum(item_qty_refunded), 0) AS BIGINT) AS qty,
       EXISTS (FROM open_report WHERE sales_order_no = order_no) AS order_listed
FROM shop_lines
WHERE status = 'processing' AND sku IS NOT NULL
  AND NOT EXISTS (FROM open_report WHERE sales_order_no = order_no AND item_code = sku)
GROUP BY entity_id, sku, order_no
