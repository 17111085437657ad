SELECT
    load_id, count(_batch_id) AS arrived, plain_mark, guarded_mark,
    count(_batch_id) FILTER (
        plain_mark IS NOT NULL AND (order_ts >= plain_mark - INTERVAL 24 HOUR) IS NOT TRUE
    ) AS plain_skipped,
    count(*) FILTER (order_ts < guarded_mark - INTERVAL 24 HOUR) AS guarded_skipped,
    coalesce(
        max((epoch_us(guarded_mark) - epoch_us(order_ts) - 1) // 86400000000 + 1)
            FILTER (order_ts < guarded_mark), 0
    )::INTEGER AS days_needed
FROM order_marks LEFT JOIN order_arrivals USING (load_id)
GROUP BY load_id, plain_mark, guarded_mark
