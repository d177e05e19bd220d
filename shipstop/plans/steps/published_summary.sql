SELECT 'Open + Refunded 2021-02-01 - 2021-06-30.csv' AS csv_name, count(*) AS output_length
FROM conflicts
