WITH members AS (
    SELECT customer_id, bool_or(in_crm AND landed_at < DATE '2023-07-01') AS early_in_crm,
        if(min(landed_at) < DATE '2023-07-01', DATE '2023-07-01', DATE '2024-01-01')
            AS first_load_date
    FROM (
        SELECT customer_id, landed_at, true AS in_crm FROM crm_customers
        UNION ALL SELECT customer_id, landed_at, false FROM checked_events WHERE valid
    )
    GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY first_load_date, customer_id) AS customer_sk,
    customer_id, customer_name, city, loyalty_tier, first_load_date,
    CASE WHEN record_id IS NULL THEN 'inferred'
         WHEN first_load_date = DATE '2023-07-01' AND NOT early_in_crm THEN 'completed'
         ELSE 'known' END AS member_state
FROM members LEFT JOIN customers USING (customer_id)
