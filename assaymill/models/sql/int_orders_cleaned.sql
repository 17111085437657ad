SELECT
    order_id, customer_id, order_ts, order_date, order_channel, order_device, promo_applied,
    promo_code, payload_item_count, _loaded_at, _batch_id, dq_failure_reason
FROM judged_orders
