-- The history and the fact with and without the extracts in which over 20% of rows are rejected.
WITH sound AS (
    SELECT _loaded_at, row_number() OVER (ORDER BY _loaded_at) AS place,
        lead(_loaded_at) OVER (ORDER BY _loaded_at) AS next_extract
    FROM int_products_cleaned GROUP BY _loaded_at
    HAVING (20000 * count(dq_failure_reason) + count(*)) // (2 * count(*)) <= 2000
), sightings AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY product_id, product_name, category, unit_price ORDER BY place
    ) AS streak
    FROM int_products_cleaned JOIN sound USING (_loaded_at) WHERE dq_failure_reason IS NULL
), mended AS (
    SELECT product_id, product_name, category, unit_price, min(_loaded_at) AS scd_valid_from,
        arg_max_null(next_extract, place) AS scd_valid_to
    FROM sightings GROUP BY product_id, product_name, category, unit_price, streak
), prices AS (
    SELECT *, scd_valid_from = min(scd_valid_from) OVER (PARTITION BY product_id) AS is_first
    FROM mended QUALIFY bool_or(scd_valid_to IS NULL) OVER (PARTITION BY product_id)
), sold AS (
    SELECT product_id, quantity * unit_price AS line_amount
    FROM int_order_items_cleaned JOIN prices USING (product_id)
    WHERE quantity > 0 AND if(is_first, TIMESTAMP '1900-01-01', scd_valid_from) <= order_ts
        AND (order_ts < scd_valid_to OR scd_valid_to IS NULL)
), former AS (
    SELECT * EXCLUDE (scd_id) FROM products_snapshot
)
SELECT
    product_id,
    (SELECT count(*) FROM former WHERE product_id = p.product_id) AS versions_before,
    (SELECT count(*) FROM mended WHERE product_id = p.product_id) AS versions_after,
    (SELECT count(*) FROM fct_order_items WHERE product_id = p.product_id) AS lines_before,
    (SELECT count(*) FROM sold WHERE product_id = p.product_id) AS lines_after,
    (SELECT coalesce(sum(line_amount), 0) FROM fct_order_items WHERE product_id = p.product_id)
        ::DECIMAL(18, 2) AS revenue_before,
    (SELECT coalesce(sum(line_amount), 0) FROM sold WHERE product_id = p.product_id)
        ::DECIMAL(18, 2) AS revenue_after
FROM (
    SELECT DISTINCT product_id
    FROM ((FROM former EXCEPT FROM mended) UNION (FROM mended EXCEPT FROM former))
) p
