-- The latest extract as every run saw it.
SELECT r.started_at AS run_at, product_id, dq_failure_reason IS NULL AS ok
FROM load_runs r JOIN int_products_cleaned p ON p._loaded_at <= r.started_at
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY run_at)
