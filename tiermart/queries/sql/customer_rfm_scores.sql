WITH buyers AS (
    SELECT customer_id, CAST(DATE '2024-01-01' - max(order_day) AS INTEGER) AS recency_days,
        count(*) AS order_count, sum(net) AS spend, count(*) OVER () AS n
    FROM dated_orders WHERE year(order_day) <= 2023 GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, CAST(spend AS DOUBLE) AS net_revenue,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS INTEGER) AS monetary_score
FROM buyers
