SELECT
    d::DATE AS date_key,
    year(d)::INTEGER AS calendar_year,
    quarter(d)::INTEGER AS calendar_quarter,
    month(d)::INTEGER AS calendar_month,
    strftime(d, '%b') AS month_name,
    strftime(d, '%V')::INTEGER AS week_of_year,
    day(d)::INTEGER AS day_of_month,
    isodow(d)::INTEGER AS day_of_week_iso,
    strftime(d, '%a') AS day_name,
    isodow(d) > 5 AS is_weekend,
    make_date(year(d), month(d), 1) AS first_day_of_month,
    last_day(d) AS last_day_of_month,
    d = (SELECT max(started_at)::DATE FROM load_runs) AS is_current_day
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days (d)
