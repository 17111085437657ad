WITH spans AS (
    SELECT product_id, version_id, valid_from AS starts, coalesce(valid_to, '9999-12-31') AS ends
    FROM inherited_history
)
SELECT
    product_id, a.version_id AS a_version_id, b.version_id AS b_version_id,
    a.starts AS a_valid_from, a.ends AS a_valid_to, b.starts AS b_valid_from, b.ends AS b_valid_to
FROM spans a JOIN spans b USING (product_id)
WHERE a.version_id < b.version_id AND a.starts < b.ends AND b.starts < a.ends
