SELECT
    order_id, line_number,
    CASE WHEN b.quantity IS NULL THEN 'added' WHEN a.quantity IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    b.order_date AS old_order_date, a.order_date AS new_order_date,
    b.line_amount AS old_amount, a.line_amount AS new_amount
FROM (FROM scheduled_fact EXCEPT FROM fct_order_items) b
FULL JOIN (FROM fct_order_items EXCEPT FROM scheduled_fact) a USING (order_id, line_number)
