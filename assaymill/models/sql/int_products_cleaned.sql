WITH kept AS (
    SELECT * FROM product_arrivals
    QUALIFY row_number() OVER (
        PARTITION BY _loaded_at, product_id
        ORDER BY source_updated_at DESC NULLS FIRST, product_name DESC NULLS FIRST,
            category DESC NULLS FIRST, unit_price DESC NULLS FIRST
    ) = 1
)
SELECT
    product_id,
    trim(product_name, ' ') AS product_name,
    if(trim(category, ' ') <> '', trim(category, ' '), 'Uncategorized') AS category,
    unit_price, source_updated_at, _loaded_at, _batch_id,
    CASE
        WHEN product_id IS NULL THEN 'missing_product_id'
        WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'missing_product_name'
        WHEN unit_price IS NULL THEN 'missing_unit_price'
        WHEN unit_price <= 0 THEN 'non_positive_unit_price'
    END AS dq_failure_reason
FROM kept
