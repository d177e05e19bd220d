WITH listed AS (
    SELECT site_id, pulled_at, order_no, count(*) AS open_rows FROM page_lines GROUP BY ALL
),
known AS (
    SELECT listed.*, change_id, status, changed_at
    FROM listed JOIN changes ON increment_id = order_no AND changed_at <= pulled_at
    WHERE change_type <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY site_id, pulled_at, order_no
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM known WHERE status IN ('canceled', 'closed')
