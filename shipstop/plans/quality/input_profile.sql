WITH profiled (table_name, column_name, is_text) AS (
    VALUES ('open_report', 'sales_order_no', true),
           ('open_report', 'requested_delivery_date', true),
           ('open_report', 'item_name', true),
           ('open_report', 'item_code', true),
           ('sales_order', 'entity_id', false),
           ('sales_order', 'increment_id', true),
           ('sales_order', 'created_at', false),
           ('sales_order', 'status', true),
           ('sales_order_item', 'order_id', false),
           ('sales_order_item', 'sku', true),
           ('sales_order_item', 'qty_ordered', false)
),
cells AS (
    FROM open_report UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_order)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_order_item)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CAST(max(length(cell)) FILTER (is_text) AS INTEGER) AS max_length
FROM profiled LEFT JOIN counted USING (column_name)
GROUP BY table_name, column_name
