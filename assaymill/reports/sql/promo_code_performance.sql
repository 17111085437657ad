SELECT
    promo_code, order_channel,
    count(DISTINCT order_id) AS entered_orders,
    count(DISTINCT order_id) FILTER (promo_applied) AS applied_orders,
    count(DISTINCT customer_id) FILTER (promo_applied) AS applied_customers,
    sum(if(promo_applied, line_amount, 0))::DECIMAL(18, 2) AS promo_revenue,
    (((promo_revenue * 200)::BIGINT + applied_orders) // nullif(2 * applied_orders, 0) * 0.01)
        ::DECIMAL(18, 2) AS avg_order_value
FROM fct_order_items WHERE promo_code IS NOT NULL
GROUP BY promo_code, order_channel
