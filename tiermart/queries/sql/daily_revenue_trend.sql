WITH sales AS (
    SELECT category, order_day, net FROM dated_orders LEFT JOIN products USING (product_id)
),
days AS (
    SELECT category, CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))
        AS DATE) AS full_date
    FROM sales GROUP BY category
)
SELECT d.category, full_date, count(*) FILTER (order_day = full_date) AS order_count,
    CAST(sum(if(order_day = full_date, net, 0)) AS DOUBLE) AS net_revenue,
    CAST(sum(if(order_day > full_date - 7, net, 0)) AS DOUBLE) AS revenue_7_days,
    CAST(sum(if(order_day >= date_trunc('month', full_date), net, 0)) AS DOUBLE)
        AS revenue_month_to_date
FROM days d LEFT JOIN sales s
    ON d.category IS NOT DISTINCT FROM s.category AND order_day BETWEEN full_date - 31 AND full_date
GROUP BY d.category, full_date
