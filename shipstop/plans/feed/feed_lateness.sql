WITH deliveries AS (
    SELECT change_id, count(*) AS copies FROM order_changes GROUP BY change_id
),
measured AS (
    SELECT received_at, copies,
           (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay,
           EXISTS (
               FROM changes later
               WHERE later.entity_id = c.entity_id AND later.received_at < c.received_at
                 AND (later.changed_at, later.change_id) > (c.changed_at, c.change_id)
           ) AS is_overtaken
    FROM changes c JOIN deliveries USING (change_id)
)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS changes,
       CAST(sum(copies - 1) AS BIGINT) AS redeliveries,
       count(*) FILTER (delay > 3600) AS late_changes,
       max(delay) AS max_delay_s,
       count(*) FILTER (is_overtaken) AS overtaken
FROM measured
GROUP BY received_day
