-- Views that several definitions use.
WITH typed_lines AS (
    SELECT sales_order_no AS order_no,
           CASE WHEN regexp_full_match(requested_delivery_date,
                                       '''\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?''')
                 AND requested_delivery_date NOT LIKE '%/0000 %'
                THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''')
           END AS requested_ts,
           item_name,
           item_code AS sku,
           CAST(requested_ts AS DATE) AS requested_date,
           requested_delivery_date AS due_text
    FROM open_report
),
due_lines AS (
    SELECT * EXCLUDE (due_text)
    FROM typed_lines
    WHERE requested_ts BETWEEN TIMESTAMP '2021-02-01' AND TIMESTAMP '2021-06-30'
),
shop_orders AS (
    SELECT *,
           increment_id AS order_no,
           coalesce(status IN ('canceled', 'closed'), false) AS is_cancelled,
           is_cancelled AND coalesce(
               CAST(created_at AS DATE) BETWEEN DATE '2021-02-01' AND DATE '2021-06-30', false
           ) AS is_selected
    FROM sales_order
),
shop_lines AS (
    SELECT o.*, sku, qty_ordered, CAST(trunc(qty_ordered) AS BIGINT) AS item_qty_refunded
    FROM shop_orders o JOIN sales_order_item ON order_id = entity_id
),
conflict_pairs AS (
    SELECT * FROM due_lines JOIN shop_lines USING (order_no, sku) WHERE is_selected
),
conflicts AS (
    SELECT order_no, requested_ts, item_name, sku, requested_date, item_qty_refunded
    FROM conflict_pairs
),
parsed_requests AS (
    SELECT run_id,
           submitted_at,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date >= '0001'
                THEN TRY_CAST(start_date AS DATE) END AS window_start,
           CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') AND end_date >= '0001'
                THEN TRY_CAST(end_date AS DATE) END AS window_end,
           'Open + Refunded ' || window_start || ' - ' || window_end || '.csv' AS csv_name
    FROM run_requests
),
windows AS (
    SELECT DISTINCT window_start, window_end, csv_name
    FROM parsed_requests
    WHERE csv_name IS NOT NULL
),
read_pages AS (
    SELECT *
    FROM report_responses
    WHERE result_code = 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY site_id, pulled_at, page_num)
),
pulls AS (
    SELECT site_id, pulled_at, p.page_count,
           count(*) FILTER (page_num BETWEEN 1 AND p.page_count) AS pages_read,
           pages_read >= p.page_count AS complete
    FROM (SELECT site_id, pulled_at, max(page_count) AS page_count
          FROM report_responses
          GROUP BY ALL) p
    LEFT JOIN read_pages USING (site_id, pulled_at)
    GROUP BY site_id, pulled_at, p.page_count
),
raw_records AS (
    SELECT * EXCLUDE (texts),
           unnest(texts) AS text,
           generate_subscripts(texts, 1) - 1 AS record_no
    FROM (
        SELECT response_id, site_id, pulled_at, page_num,
               [regexp_replace(line, '\r?\n$', '')
                FOR line IN regexp_extract_all(
                    regexp_replace(detail, '^\x{FEFF}', ''),
                    '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*\n?')
                IF NOT regexp_full_match(line, '(\r?\n)?')] AS texts
        FROM report_responses
        WHERE result_code = 0
    )
),
split_records AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           len(raw) = 4 AND array_to_string(raw, ',') = text AS is_good,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN raw] AS fields
    FROM raw_records
    WHERE record_no > 0
),
page_lines AS (
    SELECT site_id, pulled_at, page_num, record_no, response_id,
           fields[1] AS order_no,
           fields[2] AS due_text,
           CASE WHEN regexp_full_match(due_text, '''\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?''')
                 AND due_text NOT LIKE '%/0000 %'
                THEN try_strptime(due_text, '''%d/%m/%Y %H:%M:%S''')
           END AS requested_ts,
           fields[3] AS item_name,
           fields[4] AS sku
    FROM split_records SEMI JOIN read_pages USING (response_id)
    WHERE is_good
),
latest_pulls AS (
    SELECT *
    FROM pulls
    WHERE complete
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY site_id)
),
changes AS (
    SELECT DISTINCT * FROM order_changes
),
latest_changes AS (
    SELECT *
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_orders AS (
    WITH applied AS (
        SELECT c.*, o.store_id
        FROM latest_changes c LEFT JOIN sales_order o USING (entity_id)
        WHERE o.updated_at IS NULL OR o.updated_at <= c.changed_at
    )
    SELECT entity_id, increment_id, created_at, status, updated_at, store_id
    FROM sales_order ANTI JOIN applied USING (entity_id)
    UNION ALL
    SELECT entity_id, increment_id, created_at, status, changed_at, store_id
    FROM applied
    WHERE change_type <> 'delete'
)
