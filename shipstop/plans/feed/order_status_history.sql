WITH marked AS (
    SELECT *,
           lead(changed_at) OVER in_order AS next_change,
           coalesce(lag(change_type) OVER in_order, 'delete') = 'delete'
               OR lag(status) OVER in_order IS DISTINCT FROM status AS starts_period
    FROM changes
    WINDOW in_order AS (PARTITION BY entity_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *,
           count(*) FILTER (starts_period)
               OVER (PARTITION BY entity_id ORDER BY changed_at, change_id) AS period
    FROM marked
    WHERE change_type <> 'delete'
)
SELECT entity_id, CAST(period AS INTEGER) AS version_no, status, min(changed_at) AS valid_from,
       last(next_change ORDER BY changed_at, change_id) AS valid_to
FROM numbered
GROUP BY entity_id, period, status
