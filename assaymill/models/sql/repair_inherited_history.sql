-- A version wins from its own start, or from the end of another, if no later one covers that instant.
WITH versions AS (
    SELECT *, coalesce(valid_to, 'infinity') AS ends, (valid_from, version_id) AS priority
    FROM inherited_history WHERE product_id IS NOT NULL AND (valid_to <= valid_from) IS NOT TRUE
), instants AS (
    SELECT DISTINCT product_id, unnest([valid_from, ends]) AS instant FROM versions
), winners AS (
    SELECT i.product_id, instant, arg_max(version_id, priority) AS version_id
    FROM instants i
    LEFT JOIN versions v ON v.product_id = i.product_id AND valid_from <= instant AND instant < ends
    GROUP BY ALL
), turns AS (
    SELECT * FROM winners
    QUALIFY version_id IS DISTINCT FROM lag(version_id) OVER (PARTITION BY product_id ORDER BY instant)
), won AS (
    SELECT version_id, instant AS won_from,
        nullif(lead(instant) OVER (PARTITION BY product_id ORDER BY instant), 'infinity') AS won_to
    FROM turns
)
SELECT
    version_id, product_id, product_name, category, unit_price,
    won_from AS valid_from, won_to AS valid_to,
    CASE
        WHEN product_id IS NULL THEN 'unreadable_id'
        WHEN h.valid_to <= h.valid_from THEN 'empty_window'
        WHEN won_from IS NULL THEN 'superseded'
        WHEN won_from = h.valid_from AND won_to IS NOT DISTINCT FROM h.valid_to THEN 'kept'
        ELSE 'trimmed'
    END AS action
FROM inherited_history h LEFT JOIN won USING (version_id)
