-- The last copy of each line that any run took. An order's date never moves back, so the stored
-- fact's greatest date is the greatest that any earlier run had.
WITH marks AS (
    SELECT run_at, with_lookback, max(max(order_date)) OVER (
        PARTITION BY with_lookback ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM fact_by_run GROUP BY run_at, with_lookback
)
SELECT f.* EXCLUDE (run_at)
FROM fact_by_run f JOIN marks USING (run_at, with_lookback)
WHERE mark IS NULL OR order_date >= mark - 3
QUALIFY run_at = max(run_at) OVER (PARTITION BY with_lookback, order_id, line_number)
