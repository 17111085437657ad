WITH runs AS (
    SELECT started_at, lag(started_at::DATE) OVER (ORDER BY started_at) AS previous_day FROM load_runs
), profile AS (
    SELECT
        if(order_date < previous_day, previous_day - order_date, 0)::INTEGER AS days_late,
        count(DISTINCT order_id) AS order_count, sum(line_amount)::DECIMAL(18, 2) AS revenue
    FROM fct_order_items
    JOIN judged_orders USING (order_id, order_date)
    JOIN (SELECT _record_hash, min(_loaded_at) AS started_at FROM unpacked_order_arrivals GROUP BY ALL)
        USING (_record_hash)
    JOIN runs USING (started_at)
    GROUP BY ALL
), cents AS (
    SELECT
        *, (100 * sum(revenue) OVER (ORDER BY days_late))::BIGINT AS so_far,
        (100 * sum(revenue) OVER ())::BIGINT AS overall
    FROM profile
)
SELECT
    days_late, order_count, revenue,
    ((20000 * so_far + overall) // (2 * overall) * 0.01)::DECIMAL(5, 2) AS covered_pct
FROM cents
