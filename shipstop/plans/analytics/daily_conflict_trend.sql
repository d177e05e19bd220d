WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2021-02-01', DATE '2021-06-30', INTERVAL 1 DAY))
                AS DATE) AS requested_date
),
flagged AS (
    SELECT requested_date,
           EXISTS (FROM conflicts c WHERE c.order_no = d.order_no AND c.sku = d.sku) AS in_conflict
    FROM due_lines d
),
daily AS (
    SELECT requested_date, count(in_conflict) AS open_rows,
           count(*) FILTER (in_conflict) AS conflict_rows
    FROM calendar LEFT JOIN flagged USING (requested_date)
    GROUP BY requested_date
)
SELECT *, sum(conflict_rows) OVER recent / nullif(sum(open_rows) OVER recent, 0) AS rate_7d
FROM daily
WINDOW recent AS (ORDER BY requested_date ROWS 6 PRECEDING)
