SELECT
    'order_customer' AS check_name, order_id, NULL::INTEGER AS line_number,
    customer_id::VARCHAR AS failing_value
FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_calendar', order_id, NULL, strftime(order_ts, '%Y-%m-%d')
FROM bronze_orders ANTI JOIN dim_dates ON date_key = order_ts::DATE WHERE order_ts IS NOT NULL
UNION ALL
SELECT 'line_product', order_id, line_number, product_id::VARCHAR
FROM int_order_items_cleaned ANTI JOIN bronze_products USING (product_id) WHERE product_id IS NOT NULL
