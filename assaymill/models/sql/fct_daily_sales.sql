-- The average is rounded in whole cents, since DuckDB divides decimals as doubles.
SELECT
    order_date, order_channel,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_amount)::DECIMAL(18, 2) AS gross_revenue,
    sum(if(promo_applied, line_amount, 0))::DECIMAL(18, 2) AS promo_revenue,
    (((sum(line_amount) * 200)::BIGINT + order_count) // (2 * order_count) * 0.01)::DECIMAL(18, 2)
        AS avg_order_value
FROM fct_order_items GROUP BY order_date, order_channel
