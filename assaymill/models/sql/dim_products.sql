SELECT md5(product_id || '-' || valid_from) AS product_key, *
FROM (
    SELECT
        product_id, product_name, category, unit_price,
        if(scd_valid_from = min(scd_valid_from) OVER (PARTITION BY product_id),
            TIMESTAMP '1900-01-01', scd_valid_from) AS valid_from,
        coalesce(scd_valid_to, TIMESTAMP '9999-12-31') AS valid_to,
        scd_valid_to IS NULL AS is_current
    FROM products_snapshot
)
