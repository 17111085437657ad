SELECT *, count(*) AS occurrences
FROM (
    SELECT 'unit_price', unit_price::DECIMAL(21, 2) FROM bronze_products WHERE unit_price < 0
    UNION ALL
    SELECT 'quantity', quantity::DECIMAL(21, 2) FROM int_order_items_cleaned WHERE quantity < 1
) AS failing (check_name, failing_value)
GROUP BY ALL
