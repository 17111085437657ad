-- Every order row, typed, with its load. DuckDB also accepts repeated keys, trailing commas and
-- NaN as JSON; those cases have tests of their own.
SELECT
    CASE WHEN trim(r.order_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(r.order_id AS DECIMAL(38, 0)) AS BIGINT)
    END AS order_id,
    CASE WHEN trim(r.customer_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(r.customer_id AS DECIMAL(38, 0)) AS BIGINT)
    END AS customer_id,
    CASE WHEN trim(r.order_ts, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        THEN try_cast(regexp_replace(r.order_ts, '(Z|[+-]\d\d:\d\d) *$', '') AS TIMESTAMP)
    END AS order_ts,
    payload AS payload_text,
    coalesce(json_valid(payload), false) AS payload_ok,
    CASE WHEN json_valid(payload) THEN payload END AS document,
    load_id, started_at AS _loaded_at, batch_id AS _batch_id,
    r.order_id AS raw_order_id, r.order_ts AS raw_order_ts
FROM raw_orders r JOIN load_runs USING (load_id)
