-- A version opens where the previous extract lacks the same values, and closes at the first later
-- extract that lacks them.
WITH extracts AS (
    SELECT taken, lag(taken) OVER (ORDER BY taken) AS previous
    FROM (SELECT DISTINCT _loaded_at AS taken FROM product_arrivals)
), seen AS (
    SELECT product_id, product_name, category, unit_price, list(_loaded_at) AS times
    FROM int_products_cleaned WHERE dq_failure_reason IS NULL GROUP BY ALL
)
SELECT
    product_id, product_name, category, unit_price,
    md5(product_id || '-' || opening.taken) AS scd_id,
    opening.taken AS scd_valid_from,
    min(closing.taken) AS scd_valid_to
FROM seen
JOIN extracts opening
    ON list_contains(times, opening.taken) AND list_contains(times, opening.previous) IS NOT TRUE
LEFT JOIN extracts closing
    ON closing.taken > opening.taken AND NOT list_contains(times, closing.taken)
GROUP BY product_id, product_name, category, unit_price, opening.taken
