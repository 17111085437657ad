-- The typed lines of every order version.
WITH elements AS (
    SELECT
        _record_hash,
        unnest(range(payload_item_count))::INTEGER AS line_number,
        unnest(json_extract(document, '$.items[*]')) AS item
    FROM order_versions WHERE payload_item_count > 0
), texts AS (
    SELECT *, item ->> '$.product_id' AS product, item ->> '$.qty' AS qty FROM elements
)
SELECT
    _record_hash, line_number,
    CASE WHEN trim(product, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(product AS DECIMAL(38, 0)) AS BIGINT)
    END AS product_id,
    CASE WHEN trim(qty, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(try_cast(qty AS DECIMAL(38, 0)) AS BIGINT)
    END AS quantity
FROM texts
