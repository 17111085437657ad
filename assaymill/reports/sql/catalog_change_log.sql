WITH paired AS (
    SELECT
        coalesce(b.product_id, a.product_id) AS product_id,
        coalesce(b.scd_valid_to, a.scd_valid_from) AS changed_at,
        nullif(concat_ws('+',
            CASE WHEN b.product_name <> a.product_name THEN 'product_name' END,
            CASE WHEN b.category <> a.category THEN 'category' END,
            CASE WHEN b.unit_price <> a.unit_price THEN 'unit_price' END
        ), '') AS changed_columns,
        b.unit_price AS old_price, a.unit_price AS new_price
    FROM (FROM products_snapshot WHERE scd_valid_to IS NOT NULL) b
    FULL JOIN products_snapshot a ON a.product_id = b.product_id AND a.scd_valid_from = b.scd_valid_to
)
SELECT
    product_id, changed_at,
    CASE
        WHEN changed_at = min(changed_at) OVER (PARTITION BY product_id) THEN 'new'
        WHEN old_price IS NULL THEN 'returned'
        WHEN new_price IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    changed_columns, old_price, new_price
FROM paired
