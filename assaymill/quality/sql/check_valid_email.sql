SELECT customer_id, _batch_id, email AS failing_value
FROM ranked_customer_arrivals WHERE email IS NOT NULL AND NOT has_valid_email
