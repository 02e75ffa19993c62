WITH judged AS (
    SELECT d.*,
        (is_current AND (d.city <> c.city OR d.loyalty_tier <> c.loyalty_tier)) IS TRUE AS closes
    FROM customer_dim_stored d LEFT JOIN customers c USING (customer_id)
)
SELECT * EXCLUDE (closes) REPLACE (
    if(closes, DATE '2024-01-01', end_date) AS end_date, is_current AND NOT closes AS is_current)
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM judged)
        + row_number() OVER (ORDER BY customer_id),
    customer_id, customer_name, email, city, loyalty_tier, DATE '2024-01-01', NULL, true
FROM customers
WHERE customer_id IN (SELECT customer_id FROM judged WHERE closes)
    OR customer_id NOT IN (SELECT customer_id FROM judged WHERE is_current)
