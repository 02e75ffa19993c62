SELECT CASE grouping(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region'
        WHEN 2 THEN 'category' ELSE 'total' END AS grain,
    region, category, CAST(sum(net) AS DOUBLE) AS net_revenue,
    CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM current_orders LEFT JOIN products USING (product_id) LEFT JOIN warehouses USING (warehouse_id)
GROUP BY CUBE (region, category) HAVING count(*) > 0
