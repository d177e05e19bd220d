WITH delays AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, is_cancelled,
           CASE WHEN is_cancelled
                THEN (epoch_us(updated_at) - epoch_us(created_at)) // 1000000 END AS delay
    FROM shop_orders
    WHERE created_at IS NOT NULL
)
SELECT week_start, count(*) AS order_count, count(*) FILTER (is_cancelled) AS cancelled,
       count(*) FILTER (delay <= 86400) AS within_1d,
       count(*) FILTER (delay <= 604800) AS within_7d,
       count(*) FILTER (delay <= 2592000) AS within_30d,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_s
FROM delays
GROUP BY week_start
