SELECT model_name, record_id, failing_value
FROM (
    SELECT 'bronze_orders', order_id, order_ts, 24 FROM bronze_orders
    UNION ALL SELECT 'silver_orders', order_id, order_ts, 24 FROM silver_orders
    UNION ALL SELECT 'bronze_customers', customer_id, signup_date::TIMESTAMP, 0 FROM bronze_customers
) AS times (model_name, record_id, failing_value, tolerance)
WHERE failing_value > (SELECT max(started_at) FROM load_runs) + to_hours(tolerance)
