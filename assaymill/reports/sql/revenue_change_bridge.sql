WITH last_runs AS (
    SELECT started_at AS run_at, started_at = max(started_at) OVER () AS is_now
    FROM load_runs ORDER BY started_at DESC LIMIT 2
), moved AS (
    SELECT * FROM fact_by_run JOIN last_runs USING (run_at) WHERE NOT with_lookback
    QUALIFY count(*) OVER (PARTITION BY order_id, line_number, order_date, line_amount) = 1
), seen AS (
    SELECT * FROM orders_by_run JOIN last_runs USING (run_at) WHERE NOT with_lookback
), causes AS (
    SELECT n.order_id, CASE
        WHEN b.order_id IS NULL THEN 'new_order'
        WHEN b._record_hash <> n._record_hash OR b.customer_id IS DISTINCT FROM n.customer_id
            THEN 'corrected_order'
        WHEN b.ok <> n.ok THEN 'order_gate'
        ELSE 'catalog'
    END AS cause
    FROM seen n LEFT JOIN seen b ON b.order_id = n.order_id AND NOT b.is_now
    WHERE n.is_now
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month, cause,
    count(*) FILTER (is_now) AS added_lines, count(*) FILTER (NOT is_now) AS removed_lines,
    sum(if(is_now, line_amount, 0))::DECIMAL(18, 2) AS added_revenue,
    sum(if(is_now, 0, line_amount))::DECIMAL(18, 2) AS removed_revenue
FROM moved JOIN causes USING (order_id)
GROUP BY ALL
