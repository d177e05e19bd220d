WITH totals AS (
    SELECT CAST(date_trunc('month', requested_ts) AS DATE) AS due_month, sku,
           count(DISTINCT entity_id) AS order_count, count(*) AS conflicts
    FROM conflict_pairs
    GROUP BY ALL
)
SELECT due_month,
       CAST(row_number() OVER (PARTITION BY due_month ORDER BY order_count DESC, sku) AS INTEGER)
           AS place,
       sku, order_count, conflicts,
       conflicts / sum(conflicts) OVER (PARTITION BY due_month) AS share
FROM totals
QUALIFY place <= 10
