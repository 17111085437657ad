WITH counted (model_name, counts) AS (
    SELECT 'products_snapshot', MAP {
        'not_null scd_id': count(*) - count(scd_id),
        'not_null product_id': count(*) - count(product_id),
        'not_null unit_price': count(*) - count(unit_price),
        'not_null scd_valid_from': count(*) - count(scd_valid_from),
        'unique scd_id': count(DISTINCT scd_id) FILTER (copies > 1),
        'positive unit_price': count(DISTINCT unit_price) FILTER (unit_price <= 0)
    } FROM (SELECT *, count(*) OVER (PARTITION BY scd_id) AS copies FROM products_snapshot)
    UNION ALL SELECT 'dim_customers', MAP {
        'not_null customer_key': count(*) - count(customer_key),
        'not_null customer_id': count(*) - count(customer_id),
        'not_null full_name': count(*) - count(full_name),
        'not_null country_code': count(*) - count(country_code),
        'unique customer_key': count(DISTINCT customer_key) FILTER (key_copies > 1),
        'unique customer_id': count(DISTINCT customer_id) FILTER (copies > 1),
        'trimmed full_name': count(DISTINCT full_name) FILTER (full_name <> trim(full_name, ' ')),
        'length country_code': count(*) FILTER (length(country_code) <> 2),
        'not_negative days_since_signup':
            count(DISTINCT days_since_signup) FILTER (days_since_signup < 0)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_key) AS key_copies,
            count(*) OVER (PARTITION BY customer_id) AS copies
        FROM dim_customers
    )
    UNION ALL SELECT 'dim_products', MAP {
        'not_null product_key': count(*) - count(product_key),
        'not_null product_id': count(*) - count(product_id),
        'not_null unit_price': count(*) - count(unit_price),
        'not_null valid_from': count(*) - count(valid_from),
        'not_null valid_to': count(*) - count(valid_to),
        'not_null is_current': count(*) - count(is_current),
        'unique product_key': count(DISTINCT product_key) FILTER (key_copies > 1),
        'unique product_id+valid_from': count(DISTINCT (product_id, valid_from)) FILTER (copies > 1),
        'positive unit_price': count(DISTINCT unit_price) FILTER (unit_price <= 0)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS key_copies,
            count(*) OVER (PARTITION BY product_id, valid_from) AS copies
        FROM dim_products
    )
    UNION ALL SELECT 'dim_dates', MAP {
        'not_null date_key': count(*) - count(date_key),
        'not_null is_weekend': count(*) - count(is_weekend),
        'unique date_key': count(DISTINCT date_key) FILTER (copies > 1),
        'row_count *': (count(*) <> 1461)::BIGINT,
        'range calendar_year': count(*) FILTER (calendar_year NOT BETWEEN 2023 AND 2026),
        'range calendar_month': count(*) FILTER (calendar_month NOT BETWEEN 1 AND 12)
    } FROM (SELECT *, count(*) OVER (PARTITION BY date_key) AS copies FROM dim_dates)
)
SELECT
    model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures, if(value = 0, 'pass', 'error') AS status
FROM (SELECT model_name, unnest(map_entries(counts), recursive := true) FROM counted)
