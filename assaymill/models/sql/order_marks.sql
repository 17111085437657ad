-- For each load, the latest order time of earlier loads, with and without future-dated orders.
SELECT
    r.load_id,
    max(a.order_ts) AS plain_mark,
    max(a.order_ts) FILTER (a.order_ts <= a._loaded_at) AS guarded_mark
FROM load_runs r LEFT JOIN order_arrivals a ON a._loaded_at < r.started_at
GROUP BY r.load_id
