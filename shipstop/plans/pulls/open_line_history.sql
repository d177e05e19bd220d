WITH timeline AS (
    SELECT site_id, pulled_at,
           row_number() OVER in_time AS pull_no, lead(pulled_at) OVER in_time AS next_pull
    FROM pulls
    WHERE complete
    WINDOW in_time AS (PARTITION BY site_id ORDER BY pulled_at)
),
sightings AS (
    SELECT *,
           pull_no - row_number() OVER (PARTITION BY site_id, order_no, sku ORDER BY pull_no)
               AS spell
    FROM (SELECT DISTINCT site_id, pulled_at, order_no, sku FROM page_lines)
    JOIN timeline USING (site_id, pulled_at)
    WHERE order_no IS NOT NULL AND sku IS NOT NULL
)
SELECT site_id, order_no, sku, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
       count(*) AS pulls, last(next_pull ORDER BY pulled_at) AS gone_at
FROM sightings
GROUP BY site_id, order_no, sku, spell
