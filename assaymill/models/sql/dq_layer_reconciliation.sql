WITH sizes (layer, model_name, row_count, entity) AS (
    SELECT 'bronze', 'bronze_customers', count(*), NULL FROM bronze_customers
    UNION ALL SELECT 'bronze', 'bronze_products', count(*), NULL FROM bronze_products
    UNION ALL SELECT 'bronze', 'bronze_orders', count(*), NULL FROM bronze_orders
    UNION ALL SELECT 'silver', 'silver_customers', count(*), 'customer' FROM silver_customers
    UNION ALL SELECT 'silver', 'silver_products', count(*), 'product' FROM silver_products
    UNION ALL SELECT 'silver', 'silver_orders', count(*), 'order' FROM silver_orders
    UNION ALL SELECT 'silver', 'silver_order_items', count(*), 'order_item' FROM silver_order_items
    UNION ALL SELECT 'gold', 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'gold', 'fct_order_items', count(*), NULL FROM fct_order_items
    UNION ALL SELECT 'gold', 'fct_daily_sales', count(*), NULL FROM fct_daily_sales
), counts AS (
    SELECT layer, model_name, row_count, count(record_key) AS rejects, row_count + rejects AS judged
    FROM sizes LEFT JOIN silver_quarantine USING (entity) GROUP BY layer, model_name, row_count
)
SELECT
    layer, model_name, row_count, rejects AS rejected_row_count,
    ((20000 * rejects + judged) // nullif(2 * judged, 0) * 0.01)::DECIMAL(5, 2) AS rejected_pct,
    (SELECT max(started_at) FROM load_runs) AS measured_at
FROM counts
