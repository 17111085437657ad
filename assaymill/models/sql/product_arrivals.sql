-- Every catalog row, typed, with its load.
SELECT
    CASE WHEN trim(r.product_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(r.product_id AS DECIMAL(38, 0)) AS BIGINT)
    END AS product_id,
    product_name, category,
    CASE WHEN trim(r.unit_price, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(r.unit_price AS DECIMAL(10, 2))
    END AS unit_price,
    CASE WHEN trim(updated_at, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        THEN try_cast(regexp_replace(updated_at, '(Z|[+-]\d\d:\d\d) *$', '') AS TIMESTAMP)
    END AS source_updated_at,
    load_id, started_at AS _loaded_at, batch_id AS _batch_id,
    r.product_id AS raw_product_id, r.unit_price AS raw_unit_price
FROM raw_products r JOIN load_runs USING (load_id)
