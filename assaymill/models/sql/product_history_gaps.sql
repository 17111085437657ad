-- A gap starts at an end that no version covers, and lasts until the next start.
WITH spans AS (
    SELECT product_id, valid_from AS starts, coalesce(valid_to, 'infinity') AS ends
    FROM inherited_history WHERE (valid_to <= valid_from) IS NOT TRUE
), gaps AS (
    SELECT a.product_id, a.ends AS gap_from, min(b.starts) AS gap_to
    FROM spans a JOIN spans b ON a.product_id = b.product_id AND b.ends > a.ends
    GROUP BY ALL HAVING min(b.starts) > a.ends
)
SELECT
    g.product_id, gap_from, gap_to,
    count(quantity) AS lost_lines, coalesce(sum(quantity), 0)::BIGINT AS lost_units
FROM gaps g
LEFT JOIN silver_order_items l
    ON l.product_id = g.product_id AND gap_from <= order_ts AND order_ts < gap_to
GROUP BY ALL
