WITH declared AS (
    SELECT feed, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('raw_customers', 'customer_id first_name last_name email country signup_date updated_at'),
        ('raw_products', 'product_id product_name category unit_price updated_at'),
        ('raw_orders', 'order_id customer_id order_ts payload')
    ) AS feeds (feed, names)
), limited AS (
    SELECT *, CASE
        WHEN column_name LIKE '%name' THEN 200
        WHEN column_name = 'email' THEN 320
        WHEN column_name IN ('country', 'category') THEN 100
        WHEN column_name = 'payload' THEN 16777216
        ELSE 50
    END AS length_limit
    FROM declared
)
SELECT
    feed, column_name, length_limit,
    count(*) FILTER (cell = '') AS too_short,
    count(*) FILTER (length(cell) > length_limit) AS too_long,
    max(length(cell))::INTEGER AS longest,
    too_short + too_long = 0 AS passed
FROM limited LEFT JOIN feed_cells USING (feed, column_name)
GROUP BY feed, column_name, length_limit
