SELECT customer_sk, customer_id, customer_name, email, city, loyalty_tier,
    DATE '2024-01-01' AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current
FROM customers
