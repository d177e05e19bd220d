SELECT entity_id, increment_id, created_at, status FROM shop_orders WHERE is_cancelled
