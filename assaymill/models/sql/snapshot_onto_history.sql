WITH judged AS (
    SELECT h.*, h.valid_to IS NULL AND c.product_id IS NULL AS closes
    FROM inherited_history h
    LEFT JOIN silver_products c USING (product_id, product_name, category, unit_price)
)
SELECT
    product_id, version_id AS legacy_version_id, product_name, category, unit_price, valid_from,
    if(closes, (SELECT max(started_at) FROM load_runs), valid_to) AS valid_to,
    if(closes, 'closed', 'kept') AS action
FROM judged
UNION ALL
SELECT
    product_id, NULL, product_name, category, unit_price,
    (SELECT max(started_at) FROM load_runs), NULL, 'opened'
FROM silver_products c
WHERE NOT EXISTS (
    FROM judged j WHERE j.product_id = c.product_id AND j.valid_to IS NULL AND NOT closes
)
