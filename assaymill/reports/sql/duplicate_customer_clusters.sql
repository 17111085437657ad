-- Every account without a lesser neighbour floods the greater accounts that it can reach. The least
-- account of a cluster reaches all of it.
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM ranked_customer_arrivals SEMI JOIN silver_customers USING (customer_id)
    WHERE has_valid_email
), anchored AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS anchor FROM held
), links (near, far) AS (
    SELECT customer_id, anchor FROM anchored UNION SELECT anchor, customer_id FROM anchored
), reach (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM silver_customers
    WHERE customer_id NOT IN (SELECT near FROM links WHERE far < near)
    UNION
    SELECT origin, far FROM reach JOIN links ON near = customer_id WHERE far > origin
), clustered AS (
    SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY customer_id
)
SELECT
    customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    (SELECT count(*) FROM held h WHERE h.customer_id = c.customer_id) AS address_count
FROM clustered c
