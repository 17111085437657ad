SELECT
    version_id,
    CASE WHEN trim(v.product_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(v.product_id AS DECIMAL(38, 0)) AS BIGINT)
    END AS product_id,
    product_name, category, unit_price, valid_from, valid_to
FROM legacy_product_versions v
