-- Every customer row, typed, with its load.
SELECT
    CASE WHEN trim(r.customer_id, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(r.customer_id AS DECIMAL(38, 0)) AS BIGINT)
    END AS customer_id,
    first_name, last_name, email, country,
    CASE
        WHEN trim(r.signup_date, ' ') SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'
        THEN try_strptime(trim(r.signup_date, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END AS signup_date,
    CASE WHEN trim(updated_at, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        THEN try_cast(regexp_replace(updated_at, '(Z|[+-]\d\d:\d\d) *$', '') AS TIMESTAMP)
    END AS source_updated_at,
    load_id, started_at AS _loaded_at, batch_id AS _batch_id,
    r.customer_id AS raw_customer_id, r.signup_date AS raw_signup_date
FROM raw_customers r JOIN load_runs USING (load_id)
