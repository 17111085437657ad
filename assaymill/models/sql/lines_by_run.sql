SELECT
    o.* EXCLUDE (ok), line_number, l.product_id, quantity, (quantity > 0 AND p.ok) IS TRUE AS ok
FROM orders_by_run o
JOIN version_lines l USING (_record_hash)
LEFT JOIN catalog_by_run p ON p.run_at = o.run_at AND p.product_id = l.product_id
WHERE o.ok
