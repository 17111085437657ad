SELECT
    date_trunc('month', order_date)::DATE AS order_month, product_category,
    count(*) AS line_count, count(*) FILTER (f.unit_price <> p.unit_price) AS repriced_lines,
    sum(line_amount)::DECIMAL(18, 2) AS booked_revenue,
    sum(quantity * p.unit_price)::DECIMAL(18, 2) AS restated_revenue,
    (restated_revenue - booked_revenue)::DECIMAL(18, 2) AS difference
FROM fct_order_items f JOIN dim_products p USING (product_id)
WHERE is_current
GROUP BY order_month, product_category
