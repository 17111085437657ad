SELECT
    calendar_year, calendar_month, country_code, category,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS customer_count,
    sum(quantity)::BIGINT AS units_sold, sum(line_amount)::DECIMAL(18, 2) AS revenue,
    sum(if(is_weekend, line_amount, 0))::DECIMAL(18, 2) AS weekend_revenue
FROM fct_order_items
JOIN dim_customers USING (customer_key)
JOIN dim_products USING (product_key)
JOIN dim_dates ON date_key = order_date
GROUP BY ALL
