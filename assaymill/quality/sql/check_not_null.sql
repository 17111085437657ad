SELECT
    feed, column_name, raw_value,
    if(trim(raw_value, ' ') <> '', 'unreadable', 'missing') AS problem, count(*) AS occurrences
FROM (
    SELECT 'raw_customers', 'customer_id', raw_customer_id FROM customer_arrivals WHERE customer_id IS NULL
    UNION ALL
    SELECT 'raw_customers', 'signup_date', raw_signup_date FROM customer_arrivals WHERE signup_date IS NULL
    UNION ALL
    SELECT 'raw_products', 'product_id', raw_product_id FROM product_arrivals WHERE product_id IS NULL
    UNION ALL
    SELECT 'raw_products', 'unit_price', raw_unit_price FROM product_arrivals WHERE unit_price IS NULL
    UNION ALL
    SELECT 'raw_orders', 'order_id', raw_order_id FROM order_arrivals WHERE order_id IS NULL
    UNION ALL
    SELECT 'raw_orders', 'order_ts', raw_order_ts FROM order_arrivals WHERE order_ts IS NULL
) AS failing (feed, column_name, raw_value)
GROUP BY ALL
