WITH latest AS (
    SELECT max(_loaded_at) AS taken FROM product_arrivals
), old_catalog AS (
    SELECT * FROM int_products_cleaned WHERE _loaded_at < (FROM latest)
    QUALIFY _loaded_at = max(_loaded_at) OVER ()
), old_fact AS (
    SELECT order_id, line_number, product_id, order_ts, quantity * unit_price AS amount
    FROM int_order_items_cleaned JOIN dim_products USING (product_id)
    WHERE quantity > 0
        AND product_id IN (SELECT product_id FROM old_catalog WHERE dq_failure_reason IS NULL)
        AND valid_from <= order_ts AND valid_from < (FROM latest)
        AND (order_ts < valid_to OR valid_to = (FROM latest))
), merged AS (
    SELECT order_id, line_number, product_id, line_amount AS amount FROM fct_order_items
    WHERE (order_date < (SELECT max(order_ts)::DATE - 3 FROM old_fact)) IS NOT TRUE
), new_fact AS (
    SELECT product_id, amount FROM old_fact ANTI JOIN merged USING (order_id, line_number)
    UNION ALL
    SELECT product_id, amount FROM merged
), changes AS (
    SELECT product_id, closed.unit_price AS old_price, opened.unit_price AS new_price
    FROM (FROM products_snapshot WHERE scd_valid_to = (FROM latest)) closed
    FULL JOIN (FROM products_snapshot WHERE scd_valid_from = (FROM latest)) opened USING (product_id)
)
SELECT
    product_id,
    CASE
        WHEN new_price IS NULL THEN 'removed'
        WHEN old_price IS NOT NULL THEN 'changed'
        WHEN product_id IN (SELECT product_id FROM products_snapshot WHERE scd_valid_to IS NOT NULL)
            THEN 'returned'
        ELSE 'new'
    END AS change_kind,
    old_price, new_price,
    (SELECT coalesce(sum(amount), 0) FROM old_fact f WHERE f.product_id = c.product_id)::DECIMAL(18, 2)
        AS revenue_before,
    (SELECT coalesce(sum(amount), 0) FROM new_fact f WHERE f.product_id = c.product_id)::DECIMAL(18, 2)
        AS revenue_after
FROM changes c
