SELECT customer_id,
    (SELECT coalesce(max(customer_sk), 0) FROM customer_dim_stored)
        + row_number() OVER (ORDER BY customer_id) AS customer_sk
FROM customers ANTI JOIN customer_dim_stored USING (customer_id)
