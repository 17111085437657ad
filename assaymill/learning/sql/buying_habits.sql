SELECT
    customer_id,
    greatest((SELECT max(started_at)::DATE FROM load_runs) - max(order_date), 0)::INTEGER AS recency_days,
    count(DISTINCT order_id) AS order_count, sum(line_amount)::DECIMAL(18, 2) AS revenue
FROM fct_order_items GROUP BY customer_id
