WITH verdicts (model_name, run_at, ok) AS (
    SELECT 'silver_customers', run_at, ok FROM customers_by_run
    UNION ALL SELECT 'silver_products', run_at, ok FROM catalog_by_run
    UNION ALL SELECT 'silver_orders', run_at, ok FROM orders_by_run WHERE NOT with_lookback
    UNION ALL SELECT 'silver_order_items', run_at, ok FROM lines_by_run WHERE NOT with_lookback
), due AS (
    SELECT load_id, started_at AS run_at,
        unnest(['silver_customers', 'silver_products', 'silver_orders', 'silver_order_items'])
            AS model_name
    FROM load_runs
), rates AS (
    SELECT
        load_id, model_name, run_at AS measured_at,
        count(*) FILTER (ok) AS row_count, count(*) FILTER (NOT ok) AS rejected_row_count,
        ((20000 * rejected_row_count + count(ok)) // nullif(2 * count(ok), 0) * 0.01)::DECIMAL(5, 2)
            AS rejected_pct
    FROM due LEFT JOIN verdicts USING (model_name, run_at)
    GROUP BY load_id, model_name, run_at
)
SELECT
    *,
    (rejected_pct - lag(rejected_pct) OVER (PARTITION BY model_name ORDER BY measured_at))::DECIMAL(5, 2)
        AS pct_change
FROM rates
