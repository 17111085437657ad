WITH grid AS (
    SELECT date_key, unnest(['web', 'app', 'store', 'other']) AS channel, is_weekend
    FROM dim_dates
    WHERE date_key >= (SELECT min(order_date) FROM fct_daily_sales)
        AND date_key <= (SELECT max(order_date) FROM fct_daily_sales)
), filled AS (
    SELECT
        date_key, channel AS order_channel, is_weekend, coalesce(order_count, 0) AS order_count,
        coalesce(gross_revenue, 0)::DECIMAL(18, 2) AS gross_revenue
    FROM grid LEFT JOIN fct_daily_sales s ON order_date = date_key AND s.order_channel = channel
)
SELECT
    *,
    (sum(gross_revenue) OVER (
        PARTITION BY order_channel ORDER BY date_key RANGE INTERVAL 6 DAY PRECEDING
    ))::DECIMAL(18, 2) AS revenue_7d,
    (sum(gross_revenue) OVER (
        PARTITION BY order_channel, last_day(date_key) ORDER BY date_key
    ))::DECIMAL(18, 2) AS revenue_month_to_date
FROM filled
