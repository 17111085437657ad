SELECT
    load_id, model_name, row_count, rejected_row_count, rejected_pct,
    if(rejected_pct > 20, 'error', 'warn') AS status
FROM health_trend WHERE rejected_pct > 10
