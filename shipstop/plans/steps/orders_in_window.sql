SELECT entity_id, increment_id, created_at, status
FROM sales_order
WHERE created_at >= TIMESTAMP '2021-02-01' AND created_at < TIMESTAMP '2021-07-01'
