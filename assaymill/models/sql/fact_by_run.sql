-- The fact that a full build at each run would give. Later changes to the history are unknown then.
SELECT
    run_at, with_lookback,
    md5(order_id || '-' || line_number) AS order_item_key, order_id, line_number,
    md5(customer_id::VARCHAR) AS customer_key, product_key, customer_id, product_id, order_date,
    order_ts, order_channel, order_device, promo_applied, promo_code, category AS product_category,
    quantity, unit_price, (quantity * unit_price)::DECIMAL(18, 2) AS line_amount
FROM lines_by_run JOIN dim_products USING (product_id)
WHERE ok AND valid_from <= least(order_ts, run_at) AND valid_to > least(order_ts, run_at)
