WITH arrivals (feed, _batch_id, keyed, keyless) AS (
    SELECT 'raw_customers', _batch_id, count(customer_id), count(*) - count(customer_id)
    FROM customer_arrivals GROUP BY _batch_id
    UNION ALL
    SELECT 'raw_products', _batch_id, count(product_id), count(*) - count(product_id)
    FROM product_arrivals GROUP BY _batch_id
    UNION ALL
    SELECT 'raw_orders', _batch_id, count(order_id), count(*) - count(order_id)
    FROM order_arrivals GROUP BY _batch_id
), kept (feed, _batch_id, has_key, ok) AS (
    SELECT 'raw_customers', _batch_id, customer_id IS NOT NULL, dq_failure_reason IS NULL
    FROM int_customers_cleaned
    UNION ALL
    SELECT 'raw_products', _batch_id, product_id IS NOT NULL, dq_failure_reason IS NULL
    FROM int_products_cleaned
    UNION ALL
    SELECT 'raw_orders', _batch_id, order_id IS NOT NULL, dq_failure_reason IS NULL
    FROM int_orders_cleaned
)
SELECT
    feed, load_id, keyed + keyless AS arrived,
    count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
    keyed - count(*) FILTER (has_key) AS superseded,
    keyless - count(*) FILTER (NOT has_key) AS keyless_dropped
FROM arrivals LEFT JOIN kept USING (feed, _batch_id) JOIN load_runs ON batch_id = _batch_id
GROUP BY feed, load_id, keyed, keyless
