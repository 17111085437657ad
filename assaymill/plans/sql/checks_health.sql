WITH counted (checked, counts) AS (
    SELECT 'silver_quarantine', MAP {
        'not_null entity': count(*) - count(entity),
        'not_null record_key': count(*) - count(record_key),
        'not_null dq_failure_reason': count(*) - count(dq_failure_reason),
        'not_null rejected_in_batch_id': count(*) - count(rejected_in_batch_id),
        'accepted entity':
            count(DISTINCT entity) FILTER (entity NOT IN ('customer', 'product', 'order', 'order_item')),
        'accepted dq_failure_reason': count(DISTINCT dq_failure_reason) FILTER (dq_failure_reason NOT IN (
            -- Every reason for which a record can be rejected.
            'missing_customer_id', 'unparseable_signup_date', 'missing_product_id',
            'missing_product_name', 'missing_unit_price', 'non_positive_unit_price',
            'missing_order_id', 'unparseable_order_ts', 'malformed_json_payload',
            'future_dated_order', 'unknown_customer', 'missing_quantity', 'non_positive_quantity',
            'unknown_or_unpriced_product'
        ))
    } FROM silver_quarantine
    UNION ALL SELECT 'dq_layer_reconciliation', MAP {
        'not_null layer': count(*) - count(layer),
        'not_null model_name': count(*) - count(model_name),
        'not_null row_count': count(*) - count(row_count),
        'not_null rejected_row_count': count(*) - count(rejected_row_count),
        'unique layer+model_name': count(DISTINCT (layer, model_name)) FILTER (copies > 1),
        'accepted layer': count(DISTINCT layer) FILTER (layer NOT IN ('bronze', 'silver', 'gold')),
        'not_negative row_count': count(DISTINCT row_count) FILTER (row_count < 0),
        'not_negative rejected_row_count':
            count(DISTINCT rejected_row_count) FILTER (rejected_row_count < 0),
        'range rejected_pct': count(*) FILTER (rejected_pct NOT BETWEEN 0 AND 100),
        'rule rejected_pct': count(*) FILTER (rejected_pct > 10)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY layer, model_name) AS copies FROM dq_layer_reconciliation
    )
)
SELECT
    checked AS model_name, split_part(key, ' ', 1) AS check_kind, split_part(key, ' ', 2) AS subject,
    value AS failures,
    CASE WHEN value = 0 THEN 'pass' WHEN check_kind = 'rule' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT checked, unnest(map_entries(counts), recursive := true) FROM counted)
