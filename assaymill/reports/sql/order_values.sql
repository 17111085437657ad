-- The values whose quantiles are estimated.
SELECT
    date_trunc('month', order_date)::DATE AS order_month, order_channel, order_id,
    sum(line_amount) AS value
FROM fct_order_items GROUP BY ALL
