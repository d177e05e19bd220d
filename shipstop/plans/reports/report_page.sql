WITH placed AS (
    SELECT *,
           row_number() OVER (
               ORDER BY requested_ts DESC NULLS LAST, order_no NULLS FIRST, sku NULLS FIRST,
                        item_name NULLS FIRST
           ) - 1 AS place
    FROM typed_lines
)
SELECT place // 100 + 1 AS page_num, CAST(place % 100 + 1 AS INTEGER) AS row_in_page,
       requested_ts, order_no, sku, item_name
FROM placed
WHERE place // 100 + 1 IN (1, 4, (SELECT max(place) // 100 + 1 FROM placed))
