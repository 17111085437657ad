WITH members AS (
    SELECT
        customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY last_day(signup_date)) AS cohort_size
    FROM dim_customers
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS order_count,
    sum(line_amount)::DECIMAL(18, 2) AS revenue,
    ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS active_pct
FROM fct_order_items JOIN members USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
