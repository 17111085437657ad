SELECT
    order_id, customer_id, order_ts, payload_text, payload_ok, _record_hash,
    'ops_seed_extract' AS _source_system, _loaded_at, _batch_id
FROM unpacked_order_arrivals
WHERE within_lookback
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_ts, payload_text
    ORDER BY _loaded_at DESC, customer_id DESC NULLS FIRST
) = 1
