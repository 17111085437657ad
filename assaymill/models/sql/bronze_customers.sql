SELECT
    customer_id, first_name, last_name, email, country, signup_date, source_updated_at,
    md5(array_to_string(
        [coalesce(strlen(v) || ':' || v, '-')
         FOR v IN [customer_id::VARCHAR, source_updated_at::VARCHAR]], ''
    )) AS _record_hash,
    'ops_seed_extract' AS _source_system, _loaded_at, _batch_id
FROM customer_arrivals
