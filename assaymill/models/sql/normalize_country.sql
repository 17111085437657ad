SELECT s.spelling, coalesce(code, 'XX') AS country_code, row_count
FROM (SELECT upper(trim(country, ' ')) AS spelling, count(*) AS row_count FROM raw_customers GROUP BY 1) s
LEFT JOIN country_codes c ON c.spelling = s.spelling
