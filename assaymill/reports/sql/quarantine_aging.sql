-- A record's wait is unbroken back to the run from which it was rejected in every run.
WITH refusals (entity, id, run_at) AS (
    SELECT 'customer', customer_id::VARCHAR, run_at FROM customers_by_run WHERE NOT ok
    UNION ALL SELECT 'product', product_id::VARCHAR, run_at FROM catalog_by_run WHERE NOT ok
    UNION ALL SELECT 'order', order_id::VARCHAR, run_at
    FROM orders_by_run WHERE NOT ok AND NOT with_lookback
    UNION ALL SELECT 'order_item', order_id || '-' || line_number, run_at
    FROM lines_by_run WHERE NOT ok AND NOT with_lookback
), runs AS (
    SELECT
        started_at AS run_at, row_number() OVER (ORDER BY started_at DESC) AS runs_since,
        max(started_at::DATE) OVER () - started_at::DATE AS days_since
    FROM load_runs
), unbroken AS (
    SELECT * FROM refusals JOIN runs USING (run_at)
    QUALIFY runs_since = row_number() OVER (PARTITION BY entity, id ORDER BY run_at DESC)
), waits AS (
    SELECT entity, coalesce(id, '<null key>') AS record_key, count(*) AS runs, max(days_since) AS age
    FROM unbroken GROUP BY ALL
)
SELECT
    entity, dq_failure_reason, count(*) AS record_count, count(*) FILTER (runs = 1) AS new_count,
    count(*) FILTER (age > 30) AS overdue_count, max(age)::INTEGER AS oldest_age_days
FROM silver_quarantine LEFT JOIN waits USING (entity, record_key)
GROUP BY ALL
