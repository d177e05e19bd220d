WITH steps AS (
    SELECT site_id, pulled_at,
           lag(pulled_at) OVER (PARTITION BY site_id ORDER BY pulled_at) AS previous_pulled_at
    FROM pulls
    WHERE complete
    QUALIFY previous_pulled_at IS NOT NULL
),
counts AS (
    SELECT site_id, pulled_at, order_no, sku, count(*) AS n
    FROM page_lines
    WHERE order_no IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT s.*, order_no, sku, n
    FROM steps s JOIN counts c ON c.site_id = s.site_id AND c.pulled_at = s.previous_pulled_at
),
later AS (
    SELECT s.*, order_no, sku, n FROM steps s JOIN counts USING (site_id, pulled_at)
)
SELECT site_id, pulled_at, order_no, sku, previous_pulled_at,
       coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'appeared'
            WHEN rows_after = 0 THEN 'gone'
            ELSE 'changed' END AS movement
FROM earlier FULL JOIN later USING (site_id, pulled_at, previous_pulled_at, order_no, sku)
WHERE rows_before <> rows_after
