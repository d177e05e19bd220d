WITH replies AS (
    SELECT site_id, pulled_at, count(*) AS responses, max(total_count) AS total_count,
           count(DISTINCT page_num) FILTER (page_num BETWEEN 1 AND p.page_count) AS answered
    FROM report_responses JOIN pulls p USING (site_id, pulled_at)
    GROUP BY site_id, pulled_at
),
records AS (
    SELECT site_id, pulled_at,
           count(*) FILTER (is_good) AS good, count(*) FILTER (NOT is_good) AS bad
    FROM split_records SEMI JOIN read_pages USING (response_id)
    GROUP BY site_id, pulled_at
)
SELECT site_id, pulled_at, responses, page_count, total_count,
       answered - pages_read AS failed_pages,
       greatest(page_count, 0) - answered AS missing_pages,
       coalesce(good, 0) AS good_records,
       coalesce(bad, 0) AS bad_records,
       CASE WHEN failed_pages + missing_pages > 0 THEN 'incomplete'
            WHEN total_count IS DISTINCT FROM good_records THEN 'miscounted'
            ELSE 'ok' END AS verdict
FROM pulls JOIN replies USING (site_id, pulled_at) LEFT JOIN records USING (site_id, pulled_at)
