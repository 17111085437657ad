SELECT * EXCLUDE (_loaded_at, _batch_id, dq_failure_reason)
FROM int_order_items_cleaned WHERE dq_failure_reason IS NULL
