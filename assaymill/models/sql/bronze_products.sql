SELECT
    product_id, product_name, category, unit_price, source_updated_at,
    md5(array_to_string(
        [coalesce(strlen(v) || ':' || v, '-')
         FOR v IN [product_id::VARCHAR, source_updated_at::VARCHAR]], ''
    )) AS _record_hash,
    'ops_seed_extract' AS _source_system, _loaded_at, _batch_id
FROM product_arrivals
