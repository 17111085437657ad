SELECT
    order_id, line_number, product_id, quantity, order_ts, _loaded_at, _batch_id,
    CASE
        WHEN product_id IS NULL THEN 'missing_product_id'
        WHEN quantity IS NULL THEN 'missing_quantity'
        WHEN quantity < 1 THEN 'non_positive_quantity'
        WHEN product_id NOT IN (SELECT product_id FROM silver_products)
            THEN 'unknown_or_unpriced_product'
    END AS dq_failure_reason
FROM judged_orders o JOIN version_lines USING (_record_hash)
WHERE o.dq_failure_reason IS NULL
