SELECT entity_id, 'Open + Refunded ' || monday || ' - ' || (monday + 6) || '.csv' AS csv_name
FROM (SELECT entity_id, CAST(date_trunc('week', created_at) AS DATE) AS monday FROM sales_order)
