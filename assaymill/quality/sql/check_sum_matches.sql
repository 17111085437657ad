SELECT
    check_name,
    coalesce(model, 0)::DECIMAL(18, 2) AS model_total,
    coalesce(upstream, 0)::DECIMAL(18, 2) AS upstream_total,
    abs(model_total - upstream_total)::DECIMAL(18, 2) AS difference,
    difference <= 0.01 AS passed
FROM (
    SELECT 'fact_vs_daily', sum(line_amount), (SELECT sum(gross_revenue) FROM fct_daily_sales)
    FROM fct_order_items
    UNION ALL
    SELECT 'fact_vs_silver', sum(quantity)::BIGINT, (SELECT sum(quantity)::BIGINT FROM silver_order_items)
    FROM fct_order_items
    UNION ALL
    SELECT 'legacy_vs_silver', sum(quantity)::BIGINT, (SELECT sum(quantity)::BIGINT FROM silver_order_items)
    FROM join_point_in_time
) AS totals (check_name, model, upstream)
