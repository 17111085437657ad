SELECT
    md5(customer_id::VARCHAR) AS customer_key, customer_id, first_name, last_name,
    first_name || ' ' || last_name AS full_name, email, has_valid_email, country_code, signup_date,
    ((SELECT max(started_at)::DATE FROM load_runs) - signup_date)::INTEGER AS days_since_signup
FROM silver_customers
