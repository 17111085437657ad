-- Each customer's rows, numbered from the one that counts most.
SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY source_updated_at DESC NULLS FIRST, _loaded_at DESC, first_name DESC NULLS FIRST,
        last_name DESC NULLS FIRST, email DESC NULLS FIRST, country DESC NULLS FIRST,
        signup_date DESC NULLS FIRST
) AS place,
coalesce(trim(email, ' ') SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}', false)
    AS has_valid_email
FROM customer_arrivals
