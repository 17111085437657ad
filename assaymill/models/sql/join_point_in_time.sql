WITH spans AS (
    SELECT
        product_id, version_id, unit_price,
        if(row_number() OVER (PARTITION BY product_id ORDER BY valid_from, version_id) = 1,
            TIMESTAMP '1900-01-01', valid_from) AS starts,
        coalesce(valid_to, TIMESTAMP '9999-12-31') AS ends
    FROM inherited_history
)
SELECT
    order_id, line_number, version_id, product_id, order_ts, quantity, unit_price,
    (quantity * unit_price)::DECIMAL(18, 2) AS line_amount,
    count(*) OVER (PARTITION BY order_id, line_number) AS match_count
FROM silver_order_items JOIN spans USING (product_id)
WHERE starts <= order_ts AND order_ts < ends
