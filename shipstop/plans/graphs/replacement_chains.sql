WITH RECURSIVE walks AS (
    SELECT entity_id, entity_id AS reached, relation_parent_id AS next_id, [entity_id] AS path,
           CAST(0 AS BIGINT) AS open_ancestors
    FROM sales_order
    WHERE relation_parent_id IS NOT NULL
    UNION ALL
    SELECT w.entity_id, p.entity_id, p.relation_parent_id, list_append(path, p.entity_id),
           open_ancestors + CAST(
               EXISTS (FROM open_report WHERE sales_order_no = p.increment_id) AS BIGINT)
    FROM walks w JOIN sales_order p ON p.entity_id = next_id
    WHERE NOT list_contains(path, p.entity_id)
),
ends AS (
    SELECT * FROM walks WHERE NOT EXISTS (FROM sales_order p WHERE p.entity_id = next_id)
)
SELECT entity_id, reached AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth,
       CASE WHEN reached IS NULL THEN 'cycle'
            WHEN next_id IS NULL THEN 'original'
            ELSE 'dangling' END AS ending,
       open_ancestors
FROM sales_order LEFT JOIN ends USING (entity_id)
WHERE relation_parent_id IS NOT NULL
