SELECT *, count(*) AS occurrences
FROM (
    SELECT 'raw_channel', sent_channel FROM order_versions WHERE sent_channel NOT IN ('web', 'app', 'store')
    UNION ALL SELECT 'conformed_channel', order_channel FROM silver_orders WHERE order_channel = 'other'
    UNION ALL SELECT 'country', country_code FROM silver_customers WHERE country_code = 'XX'
) AS failing (check_name, failing_value)
GROUP BY ALL
