SELECT layer, model_name, row_count, money::DECIMAL(18, 2) AS money_total
FROM (
    SELECT 'bronze', 'bronze_customers', count(*), NULL FROM bronze_customers
    UNION ALL SELECT 'bronze', 'bronze_products', count(*), coalesce(sum(unit_price), 0) FROM bronze_products
    UNION ALL SELECT 'bronze', 'bronze_orders', count(*), NULL FROM bronze_orders
    UNION ALL SELECT 'silver', 'silver_customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'silver_products', count(*), coalesce(sum(unit_price), 0) FROM silver_products
    UNION ALL SELECT 'silver', 'silver_orders', count(*), NULL FROM silver_orders
    UNION ALL SELECT 'silver', 'silver_order_items', count(*), NULL FROM silver_order_items
    UNION ALL SELECT 'silver', 'silver_quarantine', count(*), NULL FROM silver_quarantine
    UNION ALL SELECT 'snapshots', 'products_snapshot', count(*), coalesce(sum(unit_price), 0) FROM products_snapshot
    UNION ALL SELECT 'gold', 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products', count(*), coalesce(sum(unit_price), 0) FROM dim_products
    UNION ALL SELECT 'gold', 'dim_dates', count(*), NULL FROM dim_dates
    UNION ALL SELECT 'gold', 'fct_order_items', count(*), coalesce(sum(line_amount), 0) FROM fct_order_items
    UNION ALL SELECT 'gold', 'fct_daily_sales', count(*), coalesce(sum(gross_revenue), 0) FROM fct_daily_sales
    UNION ALL SELECT 'gold', 'dq_layer_reconciliation', count(*), NULL FROM dq_layer_reconciliation
) AS totals (layer, model_name, row_count, money)
