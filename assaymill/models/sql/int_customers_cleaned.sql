WITH kept AS (
    SELECT *, '[^\t-\r -&(-/:-<>-@\[-_{-~]+|(?s:.)' AS word_or_delimiter
    FROM ranked_customer_arrivals WHERE place = 1
)
SELECT
    customer_id,
    CASE WHEN first_name IS NOT NULL THEN coalesce(array_to_string(
        [upper(w[1]) || lower(w[2:])
         FOR w IN regexp_extract_all(trim(first_name, ' '), word_or_delimiter)], ''
    ), '') END AS first_name,
    CASE WHEN last_name IS NOT NULL THEN coalesce(array_to_string(
        [upper(w[1]) || lower(w[2:])
         FOR w IN regexp_extract_all(trim(last_name, ' '), word_or_delimiter)], ''
    ), '') END AS last_name,
    CASE WHEN has_valid_email THEN lower(trim(email, ' ')) END AS email,
    has_valid_email,
    coalesce(code, 'XX') AS country_code,
    signup_date, source_updated_at, _loaded_at, _batch_id,
    CASE
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN signup_date IS NULL THEN 'unparseable_signup_date'
    END AS dq_failure_reason
FROM kept LEFT JOIN country_codes ON spelling = upper(trim(country, ' '))
