SELECT entity_id, created_at, CAST(created_at AS DATE) AS created_day FROM sales_order
