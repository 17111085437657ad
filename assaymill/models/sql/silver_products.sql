SELECT * EXCLUDE (_loaded_at, _batch_id, dq_failure_reason)
FROM latest_catalog WHERE dq_failure_reason IS NULL
