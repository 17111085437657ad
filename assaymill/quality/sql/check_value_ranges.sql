SELECT
    'unit_price' AS check_name, product_id AS record_id, NULL::INTEGER AS line_number, _loaded_at,
    unit_price::DECIMAL(21, 2) AS failing_value, if(unit_price > 10000, 'above', 'below') AS side
FROM bronze_products WHERE unit_price NOT BETWEEN 0.01 AND 10000
UNION ALL
SELECT
    'quantity', order_id, line_number, _loaded_at,
    quantity::DECIMAL(21, 2), if(quantity > 100, 'above', 'below')
FROM int_order_items_cleaned WHERE quantity NOT BETWEEN 1 AND 100
