SELECT
    entity, rejected_by_model, coalesce(id, '<null key>') AS record_key, dq_failure_reason,
    _batch_id AS rejected_in_batch_id, _loaded_at AS rejected_at
FROM (
    SELECT 'customer' AS entity, 'int_customers_cleaned' AS rejected_by_model,
        customer_id::VARCHAR AS id, dq_failure_reason, _batch_id, _loaded_at
    FROM int_customers_cleaned
    UNION ALL
    SELECT 'product', 'int_products_cleaned', product_id::VARCHAR,
        dq_failure_reason, _batch_id, _loaded_at
    FROM latest_catalog
    UNION ALL
    SELECT 'order', 'int_orders_cleaned', order_id::VARCHAR,
        dq_failure_reason, _batch_id, _loaded_at
    FROM int_orders_cleaned
    UNION ALL
    SELECT 'order_item', 'int_order_items_cleaned', order_id || '-' || line_number,
        dq_failure_reason, _batch_id, _loaded_at
    FROM int_order_items_cleaned
)
WHERE dq_failure_reason IS NOT NULL
