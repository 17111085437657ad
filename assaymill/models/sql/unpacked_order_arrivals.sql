-- Every order row with its payload's fields, and whether the bronze lookback takes it.
SELECT
    a.*,
    md5(array_to_string(
        [coalesce(strlen(v) || ':' || v, '-')
         FOR v IN [order_id::VARCHAR, order_ts::VARCHAR, payload_text]], ''
    )) AS _record_hash,
    coalesce(order_ts >= guarded_mark - INTERVAL 24 HOUR, true) AS within_lookback,
    order_ts::DATE AS order_date,
    document ->> '$.channel' AS sent_channel,
    CASE WHEN lower(trim(sent_channel, ' ')) IN ('web', 'app', 'store')
        THEN lower(trim(sent_channel, ' ')) ELSE 'other'
    END AS order_channel,
    lower(trim(document ->> '$.device', ' ')) AS order_device,
    (document ->> '$.promo.applied') = 'true' AS sent_promo_flag,
    nullif(trim(document ->> '$.promo.code', ' '), '') AS promo_code,
    coalesce(sent_promo_flag AND promo_code IS NOT NULL, false) AS promo_applied,
    coalesce(json_array_length(document, '$.items'), 0)::INTEGER AS payload_item_count
FROM order_arrivals a JOIN order_marks USING (load_id)
