WITH fetched AS (
    SELECT entity_id, increment_id, created_at, status, updated_at
    FROM sales_order
    WHERE coalesce(updated_at >= (SELECT max(updated_at) FROM sales_order_copy), true)
)
SELECT *,
       CASE WHEN entity_id IN (SELECT entity_id FROM sales_order_copy) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM fetched
UNION ALL
SELECT *, 'kept' FROM sales_order_copy ANTI JOIN fetched USING (entity_id)
