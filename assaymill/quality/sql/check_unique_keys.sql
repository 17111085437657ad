SELECT *, count(*) AS occurrences
FROM (
    SELECT 'customer', customer_id, NULL FROM bronze_customers WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'order', order_id, NULL FROM bronze_orders WHERE order_id IS NOT NULL
    UNION ALL SELECT 'customer_version', customer_id, source_updated_at FROM bronze_customers
    UNION ALL SELECT 'product_in_extract', product_id, _loaded_at FROM bronze_products
) AS held (check_name, key_id, key_time)
GROUP BY ALL HAVING count(*) > 1
