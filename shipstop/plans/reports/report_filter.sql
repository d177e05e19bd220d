SELECT order_no, requested_ts, sku
FROM typed_lines
WHERE requested_ts BETWEEN TIMESTAMP '2021-05-01' AND TIMESTAMP '2021-07-31'
  AND sku BETWEEN 'CL-' AND 'HM-5'
