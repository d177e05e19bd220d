WITH aged AS (
    SELECT sku, DATE '2021-07-16' - requested_date AS age,
           EXISTS (FROM shop_orders o WHERE o.order_no = l.order_no AND is_cancelled) AS cancelled
    FROM typed_lines l
    WHERE sku IS NOT NULL
)
SELECT sku, cancelled,
       count(*) FILTER (age <= 0) AS not_overdue,
       count(*) FILTER (age BETWEEN 1 AND 7) AS overdue_1_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS overdue_8_30,
       count(*) FILTER (age > 30) AS overdue_31_plus,
       count(*) FILTER (age IS NULL) AS undated
FROM aged
GROUP BY sku, cancelled
