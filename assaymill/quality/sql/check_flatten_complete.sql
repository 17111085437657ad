SELECT * FROM (
    SELECT
        order_id,
        payload_item_count::BIGINT AS expected_line_count,
        (SELECT count(*) FROM int_order_items_cleaned l WHERE l.order_id = o.order_id)
            AS actual_line_count,
        (SELECT count(*) FROM fct_order_items f WHERE f.order_id = o.order_id) AS fact_line_count,
        (
            SELECT count(*) FROM silver_quarantine
            WHERE entity = 'order_item' AND regexp_replace(record_key, '-\d+$', '') = o.order_id::VARCHAR
        ) AS quarantined_line_count
    FROM silver_orders o
)
WHERE expected_line_count <> actual_line_count
    OR expected_line_count <> fact_line_count + quarantined_line_count
