SELECT order_no AS sales_order_no, due_text AS requested_delivery_date, item_name,
       sku AS item_code,
       concat_ws(',',
           CASE WHEN coalesce(order_no, '') = '' THEN 'missing_order_no' END,
           CASE WHEN coalesce(sku, '') = '' THEN 'missing_code' END,
           CASE WHEN order_no <> trim(order_no, ' ') OR sku <> trim(sku, ' ')
                THEN 'padded_key' END,
           CASE WHEN coalesce(due_text, '') = '' THEN 'missing_time' END,
           CASE WHEN due_text <> '' AND requested_ts IS NULL THEN 'bad_time' END
       ) AS reasons
FROM typed_lines
WHERE reasons <> ''
