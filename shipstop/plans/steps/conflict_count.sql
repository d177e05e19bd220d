SELECT count(*) AS output_length FROM conflicts
