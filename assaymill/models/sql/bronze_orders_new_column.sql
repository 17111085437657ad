SELECT * FROM (
    SELECT order_id, customer_id, order_ts, payload_text, NULL AS store_code, false AS redelivered
    FROM order_versions
    UNION ALL
    SELECT
        CASE WHEN trim(w.order_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            THEN try_cast(try_cast(w.order_id AS DECIMAL(38, 0)) AS BIGINT)
        END,
        CASE WHEN trim(w.customer_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            THEN try_cast(try_cast(w.customer_id AS DECIMAL(38, 0)) AS BIGINT)
        END,
        CASE WHEN trim(w.order_ts, ' ') SIMILAR TO
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
            THEN try_cast(regexp_replace(w.order_ts, '(Z|[+-]\d\d:\d\d) *$', '') AS TIMESTAMP)
        END,
        payload, store_code, true
    FROM raw_orders_wide w
)
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_ts, payload_text
    ORDER BY redelivered DESC, customer_id DESC NULLS FIRST, store_code DESC NULLS FIRST
) = 1
