SELECT order_id, o.customer_id, order_day AS order_date, CAST(net AS DOUBLE) AS net_revenue,
    h.record_id IS NOT NULL AS known_at_order, h.city AS city_at_order,
    h.loyalty_tier AS tier_at_order, c.loyalty_tier AS current_tier
FROM current_orders o
LEFT JOIN ranked_crm h ON o.customer_id = h.customer_id AND h.landed_date <= order_day
LEFT JOIN customers c ON o.customer_id = c.customer_id
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY h.age) = 1
