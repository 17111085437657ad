WITH delivered (load_id, check_name, filled) AS (
    SELECT load_id, 'customer_email', has_valid_email FROM ranked_customer_arrivals
    UNION ALL SELECT load_id, 'product_price', unit_price IS NOT NULL FROM product_arrivals
    UNION ALL SELECT load_id, 'order_time', order_ts IS NOT NULL FROM order_arrivals
), due AS (
    SELECT load_id, unnest(['customer_email', 'product_price', 'order_time']) AS check_name
    FROM load_runs
)
SELECT
    load_id, check_name, count(filled) AS row_count, count(*) FILTER (filled) AS filled_count,
    filled_count / nullif(row_count, 0) AS filled_share,
    4 * filled_count >= 3 * row_count AS passed
FROM due LEFT JOIN delivered USING (load_id, check_name)
GROUP BY load_id, check_name
