SELECT entity_id,
       CAST(year(created_at) AS INTEGER) AS "year",
       CAST(month(created_at) AS INTEGER) AS "month",
       CAST(day(created_at) AS INTEGER) AS "day",
       CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS day_start
FROM sales_order
