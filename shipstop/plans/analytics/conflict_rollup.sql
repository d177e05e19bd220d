SELECT CAST(3 - bit_count(grouping(store_id, due_month, status)) AS INTEGER) AS depth,
       store_id, due_month, status,
       count(*) AS conflicts,
       count(DISTINCT entity_id) AS order_count,
       CAST(coalesce(sum(item_qty_refunded), 0) AS BIGINT) AS qty
FROM (SELECT *, CAST(date_trunc('month', requested_ts) AS DATE) AS due_month FROM conflict_pairs)
GROUP BY ROLLUP (store_id, due_month, status)
HAVING count(*) > 0
