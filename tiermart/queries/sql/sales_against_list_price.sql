WITH priced AS (
    SELECT o.product_id, quantity, net, unit_price_standard AS price
    FROM dated_orders o LEFT JOIN ranked_products p
        ON o.product_id = p.product_id AND CAST(p.landed_at AS DATE) <= order_day
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.age) = 1
)
SELECT product_id, count(price) AS priced_orders, count(*) - count(price) AS unpriced_orders,
    CAST(coalesce(sum(CAST(quantity AS DECIMAL(19, 0)) * price), 0) AS DOUBLE) AS list_revenue,
    CAST(sum(if(price IS NULL, 0, net)) AS DOUBLE) AS net_revenue
FROM priced GROUP BY product_id
