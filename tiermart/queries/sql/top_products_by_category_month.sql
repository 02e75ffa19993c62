SELECT month_start, category,
    CAST(row_number() OVER (PARTITION BY month_start, category ORDER BY sum(net) DESC, product_id)
        AS INTEGER) AS sales_rank,
    product_id, product_name, CAST(sum(net) AS DOUBLE) AS net_revenue,
    CAST(sum(quantity) AS BIGINT) AS units_sold
FROM dated_orders LEFT JOIN products USING (product_id)
GROUP BY month_start, category, product_id, product_name QUALIFY sales_rank <= 10
