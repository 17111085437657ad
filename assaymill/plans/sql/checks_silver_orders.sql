WITH counted (model_name, counts) AS (
    SELECT 'silver_orders', MAP {
        'not_null order_id': count(*) - count(order_id),
        'not_null customer_id': count(*) - count(customer_id),
        'not_null order_ts': count(*) - count(order_ts),
        'not_null order_date': count(*) - count(order_date),
        'not_null order_channel': count(*) - count(order_channel),
        'not_null promo_applied': count(*) - count(promo_applied),
        'not_null payload_item_count': count(*) - count(payload_item_count),
        'unique order_id': count(DISTINCT order_id) FILTER (copies > 1),
        'rule promo_applied': count(*) FILTER (promo_applied AND promo_code IS NULL),
        'row_count *': (count(*) NOT BETWEEN 100 AND 100000)::BIGINT,
        'relationship customer_id':
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM silver_customers)),
        'not_in_future order_ts':
            count(*) FILTER (order_ts > (SELECT max(started_at) + INTERVAL 1 DAY FROM load_runs)),
        'accepted order_channel':
            count(DISTINCT order_channel) FILTER (order_channel NOT IN ('web', 'app', 'store', 'other')),
        'forbidden order_channel': count(*) FILTER (order_channel = 'other'),
        'not_negative payload_item_count':
            count(DISTINCT payload_item_count) FILTER (payload_item_count < 0)
    } FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM silver_orders)
    UNION ALL SELECT 'silver_order_items', MAP {
        'not_null order_id': count(*) - count(order_id),
        'not_null line_number': count(*) - count(line_number),
        'not_null product_id': count(*) - count(product_id),
        'not_null quantity': count(*) - count(quantity),
        'unique order_id+line_number': count(DISTINCT (order_id, line_number)) FILTER (copies > 1),
        'relationship order_id': count(*) FILTER (order_id NOT IN (SELECT order_id FROM silver_orders)),
        'relationship product_id':
            count(*) FILTER (product_id NOT IN (SELECT product_id FROM silver_products)),
        'positive quantity': count(DISTINCT quantity) FILTER (quantity <= 0),
        'range quantity': count(*) FILTER (quantity NOT BETWEEN 1 AND 100)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY order_id, line_number) AS copies FROM silver_order_items
    )
)
SELECT
    model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures,
    CASE WHEN value = 0 THEN 'pass' WHEN check_kind = 'forbidden' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT model_name, unnest(map_entries(counts), recursive := true) FROM counted)
