WITH counted (model_name, counts) AS (
    SELECT 'silver_customers', MAP {
        'not_null customer_id': count(*) - count(customer_id),
        'not_null has_valid_email': count(*) - count(has_valid_email),
        'not_null country_code': count(*) - count(country_code),
        'not_null signup_date': count(*) - count(signup_date),
        'unique customer_id': count(DISTINCT customer_id) FILTER (copies > 1),
        'trimmed first_name': count(DISTINCT first_name) FILTER (first_name <> trim(first_name, ' ')),
        'trimmed last_name': count(DISTINCT last_name) FILTER (last_name <> trim(last_name, ' ')),
        'valid_email email':
            count(*) FILTER (email NOT SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'),
        'filled_share email': (count(email) < 0.75 * count(*))::BIGINT,
        'accepted country_code': count(DISTINCT country_code)
            FILTER (country_code <> 'XX' AND country_code NOT IN (SELECT code FROM country_codes)),
        'forbidden country_code': count(*) FILTER (country_code = 'XX'),
        'not_in_future signup_date':
            count(*) FILTER (signup_date > (SELECT max(started_at) FROM load_runs))
    } FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM silver_customers)
    UNION ALL SELECT 'silver_products', MAP {
        'not_null product_id': count(*) - count(product_id),
        'not_null product_name': count(*) - count(product_name),
        'not_null category': count(*) - count(category),
        'not_null unit_price': count(*) - count(unit_price),
        'unique product_id': count(DISTINCT product_id) FILTER (copies > 1),
        'trimmed product_name':
            count(DISTINCT product_name) FILTER (product_name <> trim(product_name, ' ')),
        'trimmed category': count(DISTINCT category) FILTER (category <> trim(category, ' ')),
        'positive unit_price': count(DISTINCT unit_price) FILTER (unit_price <= 0),
        'range unit_price': count(*) FILTER (unit_price NOT BETWEEN 0.01 AND 10000)
    } FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM silver_products)
)
SELECT
    model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures,
    CASE WHEN value = 0 THEN 'pass' WHEN check_kind = 'forbidden' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT model_name, unnest(map_entries(counts), recursive := true) FROM counted)
