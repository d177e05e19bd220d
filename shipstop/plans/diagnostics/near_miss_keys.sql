WITH warehouse AS (
    SELECT sales_order_no, item_code, count(*) AS open_rows FROM open_report GROUP BY ALL
),
shop AS (
    SELECT DISTINCT increment_id, sku FROM shop_lines WHERE is_cancelled
),
spellings AS (
    SELECT raw,
           translate(trim(raw, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
           CASE WHEN regexp_full_match(plain, '[0-9]+(\.0)?')
                THEN coalesce(nullif(ltrim(split_part(plain, '.', 1), '0'), ''), '0')
                ELSE nullif(plain, '') END AS clean
    FROM (SELECT unnest([sales_order_no, item_code]) AS raw FROM warehouse
          UNION
          SELECT unnest([increment_id, sku]) FROM shop)
),
clean_warehouse AS (
    SELECT w.*, n.clean AS number, c.clean AS code
    FROM warehouse w
    JOIN spellings n ON n.raw = sales_order_no
    JOIN spellings c ON c.raw = item_code
),
clean_shop AS (
    SELECT s.*, n.clean AS number, c.clean AS code
    FROM shop s JOIN spellings n ON n.raw = increment_id JOIN spellings c ON c.raw = sku
)
SELECT sales_order_no, item_code, increment_id, sku, open_rows,
       EXISTS (FROM shop s WHERE s.increment_id = sales_order_no AND s.sku = item_code)
           AS has_exact_match
FROM clean_warehouse JOIN clean_shop USING (number, code)
WHERE sales_order_no <> increment_id OR item_code <> sku
