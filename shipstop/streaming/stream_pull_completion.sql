WITH first_successes AS (
    SELECT site_id, pulled_at, page_num, min(response_id) AS response_id
    FROM report_responses
    WHERE result_code = 0
    GROUP BY ALL
)
SELECT site_id, pulled_at, page_count, pages_read,
       (SELECT count(*) FROM report_responses r
        WHERE r.site_id = p.site_id AND r.pulled_at = p.pulled_at
          AND result_code IS DISTINCT FROM 0) AS failed_responses,
       complete,
       (SELECT max(response_id) FROM first_successes s
        WHERE s.site_id = p.site_id AND s.pulled_at = p.pulled_at
          AND p.complete AND s.page_num BETWEEN 1 AND p.page_count) AS completed_by
FROM pulls p
