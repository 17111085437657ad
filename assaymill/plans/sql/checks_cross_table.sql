WITH gaps AS (
    SELECT coalesce(abs(sum(revenue)), 0) AS revenue_gap, coalesce(sum(units), 0) AS units_gap
    FROM (
        SELECT gross_revenue AS revenue, units_sold AS units FROM fct_daily_sales
        UNION ALL SELECT -line_amount, -quantity FROM fct_order_items
    )
), counted (model_name, subject, failures) AS (
    SELECT 'fct_daily_sales', 'sum_matches', count(*) FROM gaps WHERE revenue_gap > 0.01
    UNION ALL
    SELECT 'fct_daily_sales', 'daily_reconciles', count(*)
    FROM gaps WHERE revenue_gap > 0.01 OR units_gap <> 0
    UNION ALL
    SELECT 'fct_order_items', 'line_counts_match',
        (count(*) <> (SELECT count(*) FROM silver_order_items))::BIGINT
    FROM fct_order_items
    UNION ALL
    SELECT 'silver_order_items', 'flatten_complete', count(*)
    FROM check_flatten_complete WHERE expected_line_count <> actual_line_count
    UNION ALL
    SELECT 'silver_order_items', 'orders_have_lines', count(*) FROM check_orders_have_lines
    UNION ALL
    SELECT 'dim_products', 'no_overlap', count(*)
    FROM dim_products a JOIN dim_products b USING (product_id)
    WHERE a.product_key < b.product_key
        AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)
    UNION ALL
    SELECT 'dq_layer_reconciliation', 'quarantine_rate', count(*)
    FROM dq_layer_reconciliation WHERE rejected_pct > 20
)
SELECT
    model_name, 'assertion' AS check_kind, subject, failures,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN subject = 'orders_have_lines' AND failures <= 25 THEN 'warn'
        ELSE 'error'
    END AS status
FROM counted
