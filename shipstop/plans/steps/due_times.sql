SELECT due_text AS requested_delivery_date, requested_ts FROM typed_lines
