SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (status = 'canceled') AS canceled_changes,
       count(*) FILTER (status = 'closed') AS closed_changes
FROM changes
GROUP BY hour_start
