WITH judged AS (
    SELECT customer_id, is_current,
        (is_current AND (d.city <> c.city OR d.loyalty_tier <> c.loyalty_tier)) IS TRUE AS closes
    FROM customer_dim_stored d LEFT JOIN customers c USING (customer_id)
),
merged(is_current) AS (
    SELECT is_current AND NOT closes FROM judged
    UNION ALL
    SELECT true FROM customers
    WHERE customer_id IN (SELECT customer_id FROM judged WHERE closes)
        OR customer_id NOT IN (SELECT customer_id FROM judged WHERE is_current)
)
SELECT count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (NOT is_current) AS historical_rows
FROM merged
