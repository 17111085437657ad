SELECT
    order_id, order_date, order_channel, payload_item_count AS lines_in_payload,
    if(count(*) OVER () > 25, 'error', 'warn') AS status
FROM silver_orders ANTI JOIN silver_order_items USING (order_id)
