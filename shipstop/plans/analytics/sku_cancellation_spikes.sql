WITH weekly AS (
    SELECT sku, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
           count(DISTINCT entity_id) AS order_count,
           count(DISTINCT entity_id) FILTER (is_cancelled) AS cancelled
    FROM shop_lines
    GROUP BY ALL
)
SELECT w.sku, w.week_start, w.order_count, w.cancelled,
       CAST(sum(base.order_count) AS BIGINT) AS base_orders,
       CAST(sum(base.cancelled) AS BIGINT) AS base_cancelled
FROM weekly w
JOIN weekly base ON base.sku = w.sku AND w.week_start - base.week_start BETWEEN 7 AND 28
GROUP BY w.sku, w.week_start, w.order_count, w.cancelled
HAVING w.cancelled >= 3 AND base_orders >= 5
   AND w.cancelled * base_orders >= 2 * base_cancelled * w.order_count
