-- The health table once orders dated tomorrow are rejected too.
WITH lost AS (
    SELECT order_id, order_date FROM silver_orders
    WHERE order_date > (SELECT max(started_at)::DATE FROM load_runs)
), shifts (model_name, kept, rejects) AS (
    SELECT 'silver_orders', -count(*), count(*) FROM lost
    UNION ALL
    SELECT 'silver_order_items', count(dq_failure_reason) - count(*), -count(dq_failure_reason)
    FROM int_order_items_cleaned SEMI JOIN lost USING (order_id)
    UNION ALL
    SELECT 'fct_order_items', -count(*), 0 FROM fct_order_items SEMI JOIN lost USING (order_id)
    UNION ALL
    SELECT 'fct_daily_sales', -count(*), 0 FROM fct_daily_sales SEMI JOIN lost USING (order_date)
), counts AS (
    SELECT
        layer, model_name, measured_at,
        row_count + coalesce(kept, 0) AS good, rejected_row_count + coalesce(rejects, 0) AS bad
    FROM dq_layer_reconciliation LEFT JOIN shifts USING (model_name)
)
SELECT
    layer, model_name, good AS row_count, bad AS rejected_row_count,
    ((20000 * bad + good + bad) // nullif(2 * (good + bad), 0) * 0.01)::DECIMAL(5, 2) AS rejected_pct,
    measured_at
FROM counts
