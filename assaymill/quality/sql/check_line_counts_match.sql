SELECT
    product_id, coalesce(f.n, 0) AS fact_row_count, coalesce(s.n, 0) AS silver_row_count,
    fact_row_count - silver_row_count AS difference
FROM (SELECT product_id, count(*) AS n FROM fct_order_items GROUP BY ALL) f
FULL JOIN (SELECT product_id, count(*) AS n FROM silver_order_items GROUP BY ALL) s USING (product_id)
WHERE difference <> 0
