-- The true counts that the sketches estimate.
WITH bought AS (
    SELECT order_date, unnest([order_channel, 'all']) AS channel, customer_id, count(*) AS lines
    FROM fct_order_items GROUP BY order_date, order_channel, customer_id
)
SELECT
    d.order_date, d.channel AS order_channel,
    sum(lines)::BIGINT AS line_count_30d, count(DISTINCT customer_id) AS active_customers_30d
FROM (SELECT DISTINCT order_date, channel FROM bought) d
JOIN bought b ON b.channel = d.channel AND b.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY ALL
