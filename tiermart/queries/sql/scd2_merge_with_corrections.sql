WITH judged AS (
    SELECT d.*, c.customer_name AS new_name, c.email AS new_email,
        CASE WHEN NOT is_current OR c.record_id IS NULL THEN 'kept'
             WHEN d.city IS DISTINCT FROM c.city
                 OR d.loyalty_tier IS DISTINCT FROM c.loyalty_tier THEN 'closed'
             WHEN d.customer_name IS DISTINCT FROM c.customer_name
                 OR d.email IS DISTINCT FROM c.email THEN 'corrected'
             ELSE 'kept' END AS merge_action
    FROM customer_dim_stored d LEFT JOIN customers c USING (customer_id)
)
SELECT * EXCLUDE (new_name, new_email) REPLACE (
    if(merge_action = 'corrected', new_name, customer_name) AS customer_name,
    if(merge_action = 'corrected', new_email, email) AS email,
    if(merge_action = 'closed', DATE '2024-01-01', end_date) AS end_date,
    is_current AND merge_action <> 'closed' AS is_current)
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM judged)
        + row_number() OVER (ORDER BY customer_id),
    customer_id, customer_name, email, city, loyalty_tier, DATE '2024-01-01', NULL, true, 'inserted'
FROM customers
WHERE customer_id IN (SELECT customer_id FROM judged WHERE merge_action = 'closed')
    OR customer_id NOT IN (SELECT customer_id FROM judged WHERE is_current)
