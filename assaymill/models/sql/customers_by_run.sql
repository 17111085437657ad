-- Each customer as every run saw them.
SELECT r.started_at AS run_at, customer_id, customer_id IS NOT NULL AND signup_date IS NOT NULL AS ok
FROM load_runs r JOIN ranked_customer_arrivals c ON c._loaded_at <= r.started_at
QUALIFY place = min(place) OVER (PARTITION BY run_at, customer_id)
