WITH states AS (
    SELECT true AS is_after, month_start, category, net
    FROM current_orders LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT false, month_start, category, net
    FROM (SELECT * FROM ranked_events WHERE landed_at < DATE '2023-12-01'
          QUALIFY age = min(age) OVER (PARTITION BY order_id))
    LEFT JOIN (SELECT * FROM ranked_products WHERE landed_at < DATE '2023-12-01'
               QUALIFY age = min(age) OVER (PARTITION BY product_id)) USING (product_id)
)
SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
    category, CAST(sum(if(is_after, 0, net)) AS DOUBLE) AS revenue_before,
    CAST(sum(if(is_after, net, 0)) AS DOUBLE) AS revenue_after,
    count(*) FILTER (NOT is_after) AS orders_before, count(*) FILTER (is_after) AS orders_after
FROM states GROUP BY month_start, category
