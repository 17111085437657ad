SELECT
    md5(order_id || '-' || line_number) AS order_item_key,
    order_id, line_number, customer_key, product_key, customer_id, product_id, order_date, order_ts,
    order_channel, order_device, promo_applied, promo_code, category AS product_category,
    quantity, unit_price, (quantity * unit_price)::DECIMAL(18, 2) AS line_amount
FROM silver_order_items
JOIN silver_orders USING (order_id, order_ts)
JOIN dim_customers USING (customer_id)
JOIN dim_products USING (product_id)
WHERE valid_from <= order_ts AND order_ts < valid_to
