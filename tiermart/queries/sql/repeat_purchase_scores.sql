-- Not stated: probability
SELECT customer_id, count(*) AS prior_orders,
    CAST(DATE '2023-10-01' - max(order_day) AS INTEGER) AS recency_days,
    customer_id IN (
        SELECT customer_id FROM dated_orders
        WHERE order_day BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
    ) AS ordered_again
FROM dated_orders WHERE order_day < DATE '2023-10-01' GROUP BY customer_id
