SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
    category, CAST(sum(net) AS DOUBLE) AS total_net_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(DISTINCT order_id) AS order_count
FROM current_orders LEFT JOIN products USING (product_id)
GROUP BY month_start, category
