SELECT entity_id,
       CASE WHEN c.entity_id IS NULL THEN 'only_live'
            WHEN o.entity_id IS NULL THEN 'only_copy'
            ELSE 'differs' END AS drift,
       CASE WHEN drift = 'differs' THEN concat_ws(',',
           CASE WHEN o.increment_id IS DISTINCT FROM c.increment_id THEN 'increment_id' END,
           CASE WHEN o.created_at IS DISTINCT FROM c.created_at THEN 'created_at' END,
           CASE WHEN o.status IS DISTINCT FROM c.status THEN 'status' END,
           CASE WHEN o.updated_at IS DISTINCT FROM c.updated_at THEN 'updated_at' END
       ) END AS changed_columns,
       coalesce(o.is_selected, false) AS selected_live,
       coalesce(c.status IN ('canceled', 'closed')
                AND CAST(c.created_at AS DATE) BETWEEN DATE '2021-02-01' AND DATE '2021-06-30',
                false) AS selected_copy
FROM shop_orders o FULL JOIN sales_order_copy c USING (entity_id)
WHERE changed_columns IS DISTINCT FROM ''
