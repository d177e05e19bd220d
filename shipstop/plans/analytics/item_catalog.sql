WITH products AS (
    SELECT sku, count(*) AS item_rows FROM sales_order_item WHERE sku IS NOT NULL GROUP BY sku
),
names AS (
    SELECT item_code AS sku, nullif(trim(item_name, ' '), '') AS name, count(*) AS n
    FROM open_report
    GROUP BY ALL
)
SELECT sku, item_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS open_rows,
       first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL) AS item_name,
       count(name) AS name_variants
FROM products LEFT JOIN names USING (sku)
GROUP BY sku, item_rows
