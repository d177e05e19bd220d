WITH listed AS (
    SELECT DISTINCT site_id, pulled_at, order_no
    FROM page_lines JOIN pulls USING (site_id, pulled_at)
    WHERE complete
), starts AS (
    SELECT site_id, order_no, min(pulled_at) AS started
    FROM listed JOIN shop_orders USING (order_no)
    WHERE is_cancelled AND updated_at <= pulled_at
    GROUP BY ALL
), cases AS (
    SELECT s.site_id, min(p.pulled_at) FILTER (l.order_no IS NULL) AS cleared_at,
           CAST(coalesce(cleared_at, max(p.pulled_at)) AS DATE) - CAST(started AS DATE) AS days
    FROM starts s
    JOIN pulls p ON p.site_id = s.site_id AND complete AND p.pulled_at >= started
    LEFT JOIN listed l
      ON l.site_id = s.site_id AND l.pulled_at = p.pulled_at AND l.order_no = s.order_no
    GROUP BY s.site_id, s.order_no, started
), counts AS (
    SELECT site_id, CAST(days AS INTEGER) AS days,
           CAST(sum(count(*)) OVER (PARTITION BY site_id ORDER BY days DESC) AS BIGINT) AS at_risk,
           count(cleared_at) AS cleared, count(*) - count(cleared_at) AS censored
    FROM cases
    GROUP BY site_id, cases.days
)
SELECT *, list_reduce(
    list(1 - cleared / at_risk) OVER (PARTITION BY site_id ORDER BY days), lambda a, b: a * b
) AS still_listed
FROM counts
