SELECT * FROM unpacked_order_arrivals
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_ts, payload_text
    ORDER BY _loaded_at DESC, customer_id DESC NULLS FIRST
) = 1
