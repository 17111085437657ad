SELECT
    order_id, customer_id, order_ts, payload_text, payload_ok, _record_hash,
    'ops_seed_extract' AS _source_system, _loaded_at, _batch_id
FROM order_versions
