WITH numbered AS (
    SELECT row_number() OVER () AS arrival, load_id, _loaded_at, document::JSON AS document
    FROM order_arrivals WHERE json_type(document) = 'OBJECT'
), scoped AS (
    SELECT arrival, load_id, _loaded_at, unnest(
        [{'scope': 'root', 'body': document}, {'scope': 'promo', 'body': document -> '$.promo'}]
        || [{'scope': 'item', 'body': item} FOR item IN json_extract(document, '$.items[*]')],
        max_depth := 2
    )
    FROM numbered
), members AS (
    SELECT
        arrival, load_id, _loaded_at, scope,
        unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS sql_type
    FROM scoped WHERE json_type(body) = 'OBJECT'
), counted AS (
    SELECT
        load_id, scope, field_name,
        CASE
            WHEN sql_type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(sql_type)
            WHEN sql_type = 'VARCHAR' THEN 'string'
            ELSE 'number'
        END AS json_type,
        count(DISTINCT arrival) AS payload_count, _loaded_at
    FROM members GROUP BY ALL
)
SELECT
    * EXCLUDE (_loaded_at),
    rank() OVER (PARTITION BY scope, field_name, json_type ORDER BY _loaded_at) = 1 AS is_new
FROM counted
