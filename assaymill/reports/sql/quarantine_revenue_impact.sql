SELECT
    dq_failure_reason, order_channel,
    count(DISTINCT o._record_hash) AS order_count,
    count(line_number) AS line_count,
    count(unit_price) AS priceable_lines,
    coalesce(sum(quantity) FILTER (unit_price IS NOT NULL), 0)::BIGINT AS held_units,
    coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS held_revenue
FROM judged_orders o
LEFT JOIN version_lines l USING (_record_hash)
LEFT JOIN silver_products p ON p.product_id = if(quantity > 0, l.product_id, NULL)
WHERE dq_failure_reason IS NOT NULL
GROUP BY ALL
