SELECT run_id, window_start, window_end,
       CASE WHEN csv_name IS NULL THEN 'invalid'
            WHEN window_start > window_end THEN 'reversed'
            ELSE 'valid' END AS verdict,
       CASE WHEN csv_name IS NOT NULL THEN CAST(window_start AS TIMESTAMP) END AS from_ts,
       CASE WHEN csv_name IS NOT NULL THEN CAST(window_end AS TIMESTAMP) END AS to_ts,
       csv_name,
       CASE WHEN csv_name IS NOT NULL
            THEN first_value(run_id) OVER (PARTITION BY csv_name ORDER BY submitted_at, run_id)
       END AS first_run_id
FROM parsed_requests
