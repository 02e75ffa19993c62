-- Not stated: segment
SELECT customer_id, CAST(DATE '2024-01-01' - max(order_day) AS INTEGER) AS recency_days,
    count(*) AS order_count, CAST(sum(net) AS DOUBLE) AS net_revenue
FROM dated_orders WHERE year(order_day) <= 2023 GROUP BY customer_id
