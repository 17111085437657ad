WITH sales AS (
    SELECT
        date_trunc('quarter', order_date)::DATE AS quarter_start, product_category, product_id,
        sum(quantity)::BIGINT AS units_sold, sum(line_amount)::DECIMAL(18, 2) AS revenue
    FROM fct_order_items GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (league ORDER BY revenue DESC, product_id)::INTEGER AS sales_rank,
        (100 * sum(revenue) OVER league)::BIGINT AS league_cents
    FROM sales WINDOW league AS (PARTITION BY quarter_start, product_category)
)
SELECT
    quarter_start, product_category, sales_rank, product_id, product_name, units_sold, revenue,
    ((20000 * (100 * revenue)::BIGINT + league_cents) // (2 * league_cents) * 0.01)::DECIMAL(5, 2)
        AS share_pct
FROM ranked JOIN dim_products USING (product_id)
WHERE is_current AND sales_rank <= 10
