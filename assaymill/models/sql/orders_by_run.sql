-- Each order as every run saw it, both with and without the bronze lookback.
WITH kept AS (
    SELECT r.started_at AS run_at, r.with_lookback, o.* EXCLUDE (payload_text, document)
    FROM (SELECT started_at, unnest([false, true]) AS with_lookback FROM load_runs) r
    JOIN unpacked_order_arrivals o ON o._loaded_at <= r.started_at
    WHERE within_lookback OR NOT with_lookback
    QUALIFY row_number() OVER (
        PARTITION BY run_at, with_lookback, order_id
        ORDER BY order_ts DESC NULLS FIRST, _loaded_at DESC, payload_text DESC NULLS FIRST,
            customer_id DESC NULLS FIRST
    ) = 1
)
SELECT
    kept.*,
    (order_id IS NOT NULL AND payload_ok AND order_date <= run_at::DATE + 1 AND c.ok) IS TRUE AS ok
FROM kept LEFT JOIN customers_by_run c USING (run_at, customer_id)
