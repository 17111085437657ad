WITH counted (model_name, counts) AS (
    SELECT 'bronze_customers', MAP {
        'not_null customer_id': count(*) - count(customer_id),
        'not_null signup_date': count(*) - count(signup_date),
        'valid_email email': count(email) FILTER (NOT has_valid_email)
    } FROM ranked_customer_arrivals
    UNION ALL SELECT 'bronze_products', MAP {
        'not_null product_id': count(*) - count(product_id),
        'not_null unit_price': count(*) - count(unit_price),
        'not_negative unit_price': count(DISTINCT unit_price) FILTER (unit_price < 0)
    } FROM bronze_products
    UNION ALL SELECT 'bronze_orders', MAP {
        'not_null order_id': count(*) - count(order_id),
        'not_null order_ts': count(*) - count(order_ts),
        'not_null payload': count(*) FILTER (NOT payload_ok),
        'not_in_future order_ts':
            count(*) FILTER (order_ts > (SELECT max(started_at) + INTERVAL 1 DAY FROM load_runs)),
        'not_null _record_hash': count(*) - count(_record_hash),
        'unique _record_hash':
            (SELECT count(*) FROM (SELECT 1 FROM bronze_orders GROUP BY _record_hash HAVING count(*) > 1))
    } FROM bronze_orders
)
SELECT
    model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures,
    CASE WHEN value = 0 THEN 'pass' WHEN subject = '_record_hash' THEN 'error' ELSE 'warn' END AS status
FROM (SELECT model_name, unnest(map_entries(counts), recursive := true) FROM counted)
