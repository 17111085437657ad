WITH counted (entity, accepted_rows, counts) AS (
    SELECT 'customer', count(*), MAP {
        'name_tidied': count(*) FILTER (s.first_name <> b.first_name OR s.last_name <> b.last_name),
        'email_tidied': count(*) FILTER (b.has_valid_email AND b.email <> lower(trim(b.email, ' '))),
        'email_blanked': count(b.email) FILTER (NOT b.has_valid_email),
        'country_conformed': count(*) FILTER (country_code <> 'XX' AND country_code <> country),
        'country_unknown': count(*) FILTER (country_code = 'XX')
    } FROM silver_customers s JOIN ranked_customer_arrivals b USING (customer_id) WHERE place = 1
    UNION ALL SELECT 'product', count(*), MAP {
        'name_tidied': count(*) FILTER (product_name <> trim(product_name, ' ')),
        'category_tidied': count(*) FILTER (trim(category, ' ') NOT IN ('', category)),
        'category_defaulted': count(*) FILTER (coalesce(trim(category, ' '), '') = '')
    } FROM (
        SELECT * FROM product_arrivals SEMI JOIN silver_products USING (product_id)
        QUALIFY row_number() OVER (
            PARTITION BY product_id
            ORDER BY _loaded_at DESC, source_updated_at DESC NULLS FIRST,
                product_name DESC NULLS FIRST, category DESC NULLS FIRST
        ) = 1
    )
    UNION ALL SELECT 'order', count(*), MAP {
        'channel_tidied': count(*) FILTER (
            lower(trim(sent_channel, ' ')) IN ('web', 'app', 'store', 'other')
            AND sent_channel NOT IN ('web', 'app', 'store', 'other')
        ),
        'device_tidied': count(*) FILTER (order_device <> (document ->> '$.device')),
        'promo_code_tidied': count(*) FILTER (regexp_matches(document ->> '$.promo.code', '^ | $|^$')),
        'channel_unknown': count(*) FILTER (
            coalesce(lower(trim(sent_channel, ' ')), '') NOT IN ('web', 'app', 'store', 'other')
        ),
        'promo_flag_cleared': count(*) FILTER (sent_promo_flag AND promo_code IS NULL)
    } FROM judged_orders WHERE dq_failure_reason IS NULL
)
SELECT
    entity, key AS repair, value AS repaired_rows, accepted_rows,
    ((20000 * value + accepted_rows) // nullif(2 * accepted_rows, 0) * 0.01)::DECIMAL(5, 2)
        AS repaired_pct
FROM (SELECT entity, accepted_rows, unnest(map_entries(counts), recursive := true) FROM counted)
