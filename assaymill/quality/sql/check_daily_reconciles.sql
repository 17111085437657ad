WITH stale AS (
    SELECT order_date, order_channel, sum(line_amount) AS revenue, sum(quantity) AS units
    FROM fact_by_run
    WHERE NOT with_lookback
        AND run_at = (SELECT started_at FROM load_runs ORDER BY started_at DESC LIMIT 1 OFFSET 1)
    GROUP BY ALL
), fresh AS (
    SELECT order_date, order_channel, sum(line_amount) AS revenue, sum(quantity) AS units
    FROM fct_order_items GROUP BY ALL
)
SELECT
    order_date, order_channel,
    coalesce(stale.revenue, 0)::DECIMAL(18, 2) AS aggregate_revenue,
    coalesce(fresh.revenue, 0)::DECIMAL(18, 2) AS fact_revenue,
    coalesce(stale.units, 0)::BIGINT AS aggregate_units,
    coalesce(fresh.units, 0)::BIGINT AS fact_units
FROM stale FULL JOIN fresh USING (order_date, order_channel)
WHERE abs(aggregate_revenue - fact_revenue) > 0.01 OR aggregate_units <> fact_units
