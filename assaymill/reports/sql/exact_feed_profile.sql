-- The profile with true distinct counts in place of the estimates.
SELECT
    feed, load_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, max(length(cell))::INTEGER AS max_length,
    count(DISTINCT cell) AS distinct_estimate
FROM feed_cells GROUP BY ALL
