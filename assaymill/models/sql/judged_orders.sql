WITH kept AS (
    SELECT * FROM order_versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_ts DESC NULLS FIRST, _loaded_at DESC, payload_text DESC NULLS FIRST
    ) = 1
)
SELECT *, CASE
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN order_ts IS NULL THEN 'unparseable_order_ts'
    WHEN NOT payload_ok THEN 'malformed_json_payload'
    WHEN order_date > (SELECT max(started_at)::DATE + 1 FROM load_runs) THEN 'future_dated_order'
    WHEN (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE
        THEN 'unknown_customer'
END AS dq_failure_reason
FROM kept
