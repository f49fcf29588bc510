SELECT * EXCLUDE (delivery_id, received_at) FROM raw_deliveries WHERE delivery_id IS NULL
