SELECT
    order_id, count(*) AS arrivals, count(DISTINCT (order_ts, payload_text)) AS versions,
    count(DISTINCT load_id) AS load_count, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
    CASE
        WHEN count(DISTINCT (order_ts, payload_text, customer_id)) > count(DISTINCT [order_ts])
            THEN 'conflict'
        WHEN versions > 1 THEN 'correction'
        ELSE 'retry'
    END AS replay_kind
FROM order_arrivals WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
