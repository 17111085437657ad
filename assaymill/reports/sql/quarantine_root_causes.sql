WITH blocked (parent_entity, parent_id, order_id, order_ts) AS (
    SELECT 'customer', customer_id, order_id, order_ts
    FROM int_orders_cleaned WHERE dq_failure_reason = 'unknown_customer'
    UNION ALL
    SELECT 'product', product_id, order_id, order_ts
    FROM int_order_items_cleaned WHERE dq_failure_reason = 'unknown_or_unpriced_product'
)
SELECT
    parent_entity, parent_id,
    CASE
        WHEN parent_id IS NULL THEN 'no_key'
        WHEN dq_failure_reason IS NOT NULL THEN dq_failure_reason
        WHEN parent_entity = 'product' AND parent_id IN (SELECT product_id FROM bronze_products)
            THEN 'removed_from_catalog'
        ELSE 'never_sent'
    END AS root_cause,
    count(*) AS blocked_rows, count(DISTINCT order_id) AS blocked_orders,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM blocked LEFT JOIN silver_quarantine ON entity = parent_entity AND record_key = parent_id::VARCHAR
GROUP BY parent_entity, parent_id, dq_failure_reason
