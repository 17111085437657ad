WITH counted (model_name, counts) AS (
    SELECT 'fct_order_items', MAP {
        'not_null order_item_key': count(*) - count(order_item_key),
        'not_null customer_key': count(*) - count(customer_key),
        'not_null product_key': count(*) - count(product_key),
        'not_null order_date': count(*) - count(order_date),
        'not_null quantity': count(*) - count(quantity),
        'not_null unit_price': count(*) - count(unit_price),
        'not_null line_amount': count(*) - count(line_amount),
        'unique order_item_key': count(DISTINCT order_item_key) FILTER (key_copies > 1),
        'unique order_id+line_number': count(DISTINCT (order_id, line_number)) FILTER (copies > 1),
        'rule line_amount': count(*) FILTER (line_amount <> quantity * unit_price),
        'relationship customer_key':
            count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customers)),
        'relationship product_key':
            count(*) FILTER (product_key NOT IN (SELECT product_key FROM dim_products)),
        'relationship order_date': count(*) FILTER (order_date NOT IN (SELECT date_key FROM dim_dates)),
        'accepted order_channel':
            count(DISTINCT order_channel) FILTER (order_channel NOT IN ('web', 'app', 'store', 'other')),
        'positive quantity': count(DISTINCT quantity) FILTER (quantity <= 0),
        'positive unit_price': count(DISTINCT unit_price) FILTER (unit_price <= 0),
        'not_negative line_amount': count(DISTINCT line_amount) FILTER (line_amount < 0)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY order_item_key) AS key_copies,
            count(*) OVER (PARTITION BY order_id, line_number) AS copies
        FROM fct_order_items
    )
    UNION ALL SELECT 'fct_daily_sales', MAP {
        'not_null order_date': count(*) - count(order_date),
        'not_null order_channel': count(*) - count(order_channel),
        'not_null order_count': count(*) - count(order_count),
        'not_null units_sold': count(*) - count(units_sold),
        'not_null gross_revenue': count(*) - count(gross_revenue),
        'not_null promo_revenue': count(*) - count(promo_revenue),
        'not_null avg_order_value': count(*) - count(avg_order_value),
        'unique order_date+order_channel':
            count(DISTINCT (order_date, order_channel)) FILTER (copies > 1),
        'relationship order_date': count(*) FILTER (order_date NOT IN (SELECT date_key FROM dim_dates)),
        'positive order_count': count(DISTINCT order_count) FILTER (order_count <= 0),
        'not_negative units_sold': count(DISTINCT units_sold) FILTER (units_sold < 0),
        'not_negative gross_revenue': count(DISTINCT gross_revenue) FILTER (gross_revenue < 0),
        'not_negative promo_revenue': count(DISTINCT promo_revenue) FILTER (promo_revenue < 0),
        'not_negative avg_order_value': count(DISTINCT avg_order_value) FILTER (avg_order_value < 0)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY order_date, order_channel) AS copies FROM fct_daily_sales
    )
)
SELECT
    model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures, if(value = 0, 'pass', 'error') AS status
FROM (SELECT model_name, unnest(map_entries(counts), recursive := true) FROM counted)
