SELECT 'promo_has_code' AS check_name, order_id AS record_id, order_ts AS record_time
FROM order_versions WHERE sent_promo_flag AND promo_code IS NULL
UNION ALL
SELECT 'window_is_positive', version_id, valid_from
FROM legacy_product_versions WHERE valid_from >= valid_to
