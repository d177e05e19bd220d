-- DuckDB measures edits in bytes, so the characters of each pair are first mapped to ASCII.
WITH candidates AS (
    SELECT DISTINCT order_no, sku FROM shop_lines WHERE is_cancelled AND sku IS NOT NULL
),
strays AS (
    SELECT DISTINCT order_no, sku AS item_code
    FROM typed_lines ANTI JOIN candidates USING (order_no, sku)
),
measured AS (
    SELECT order_no, item_code, sku,
           array_to_string(list_sort(list_distinct(split(item_code || sku, ''))), '') AS used,
           array_to_string([chr(CAST(i AS INTEGER)) FOR i IN range(1, 128)], '') AS narrow,
           levenshtein(translate(item_code, used, narrow), translate(sku, used, narrow)) AS edits
    FROM strays JOIN candidates USING (order_no)
)
SELECT order_no, item_code, min(sku) AS suggested_sku, CAST(edits AS INTEGER) AS distance,
       count(*) AS tied
FROM measured
WHERE edits <= 2
GROUP BY order_no, item_code, edits
QUALIFY edits = min(edits) OVER (PARTITION BY order_no, item_code)
