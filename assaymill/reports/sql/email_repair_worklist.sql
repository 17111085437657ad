WITH emails AS (
    SELECT
        customer_id,
        first(email ORDER BY place) AS raw_email,
        first(lower(trim(email, ' ')) ORDER BY place) FILTER (has_valid_email) AS last_valid_email
    FROM ranked_customer_arrivals GROUP BY customer_id
)
SELECT
    customer_id, full_name, country_code, raw_email,
    if(trim(raw_email, ' ') <> '', 'malformed', 'missing') AS problem, last_valid_email,
    count(DISTINCT order_id) AS order_count, coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS revenue
FROM dim_customers JOIN emails USING (customer_id) LEFT JOIN fct_order_items USING (customer_id)
WHERE NOT has_valid_email
GROUP BY ALL
