-- Every text cell of the three feeds.
SELECT 'raw_customers' AS feed, *
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    customer_id, first_name, last_name, email, country, signup_date, updated_at
))
UNION ALL BY NAME
SELECT 'raw_products' AS feed, *
FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    product_id, product_name, category, unit_price, updated_at
))
UNION ALL BY NAME
SELECT 'raw_orders' AS feed, *
FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    order_id, customer_id, order_ts, payload
))
