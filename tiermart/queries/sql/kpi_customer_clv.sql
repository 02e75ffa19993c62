SELECT customer_sk, c.customer_id, CAST(sum(net) AS DOUBLE) AS lifetime_value,
    CASE WHEN sum(net) >= 10000 THEN 'Platinum' WHEN sum(net) >= 5000 THEN 'Gold'
         WHEN sum(net) >= 1000 THEN 'Silver' ELSE 'Bronze' END AS clv_bucket
FROM current_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY customer_sk, c.customer_id
