-- A table is skipped if any table that it needs, however indirectly, has an error.
WITH RECURSIVE needs (model_name, needed) AS (
    VALUES
        ('silver_customers', 'bronze_customers'), ('silver_products', 'bronze_products'),
        ('silver_orders', 'bronze_orders'), ('silver_orders', 'silver_customers'),
        ('silver_order_items', 'silver_orders'), ('silver_order_items', 'silver_products'),
        ('silver_quarantine', 'silver_orders'), ('silver_quarantine', 'silver_products'),
        ('products_snapshot', 'silver_products'), ('dim_products', 'products_snapshot'),
        ('dim_customers', 'silver_customers'), ('fct_order_items', 'silver_order_items'),
        ('fct_order_items', 'dim_customers'), ('fct_order_items', 'dim_products'),
        ('fct_order_items', 'dim_dates'), ('fct_daily_sales', 'fct_order_items'),
        ('dq_layer_reconciliation', 'fct_daily_sales'),
        ('dq_layer_reconciliation', 'silver_quarantine')
), graded AS (
    SELECT
        model_name,
        count(*) FILTER (status = 'error') AS error_checks,
        count(*) FILTER (status = 'warn') AS warn_checks
    FROM check_suite_report GROUP BY model_name
), skipped AS (
    SELECT model_name FROM needs
    WHERE needed IN (SELECT model_name FROM graded WHERE error_checks > 0)
    UNION
    SELECT needs.model_name FROM needs JOIN skipped ON needed = skipped.model_name
)
SELECT
    model_name,
    CASE WHEN error_checks > 0 THEN 'error' WHEN warn_checks > 0 THEN 'warn' ELSE 'pass' END AS status,
    row_count, error_checks, warn_checks
FROM graded JOIN control_totals USING (model_name) ANTI JOIN skipped USING (model_name)
UNION ALL
SELECT model_name, 'skipped', NULL, NULL, NULL FROM skipped
