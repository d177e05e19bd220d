WITH contents AS (
    SELECT site_id, pulled_at, page_num, list((order_no, due_text, item_name, sku)) AS content
    FROM page_lines
    GROUP BY site_id, pulled_at, page_num
)
SELECT this.site_id, this.pulled_at, this.page_num, len(this.content) AS records,
       len(list_intersect(this.content, previous.content)) AS shared_records
FROM contents this
JOIN contents previous
  ON previous.site_id = this.site_id AND previous.pulled_at = this.pulled_at
 AND previous.page_num = this.page_num - 1
WHERE shared_records > 0
