SELECT order_id, customer_sk, product_sk, warehouse_sk, c.customer_id, p.product_id, w.warehouse_id,
    date_key, quantity, CAST(unit_price * 1.27 AS DOUBLE) AS unit_price_usd,
    coalesce(discount, 0.00) AS discount, CAST(gross AS DOUBLE) AS gross_revenue,
    CAST(net AS DOUBLE) AS net_revenue, status AS order_status, DATE '2024-01-01' AS load_date
FROM current_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN warehouses w ON o.warehouse_id = w.warehouse_id
