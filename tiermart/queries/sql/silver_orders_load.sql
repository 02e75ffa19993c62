SELECT event_id, order_id, customer_id, product_id, warehouse_id, order_day AS order_date,
    delivery_day AS delivery_date, quantity, unit_price, currency,
    coalesce(discount, 0.00) AS discount, status AS order_status, order_note, order_updated_at,
    o.landed_at, CAST(unit_price * 1.27 AS DOUBLE) AS unit_price_usd,
    DATE '2024-01-01' AS load_date, category, sub_category, unit_price_standard
FROM current_orders o LEFT JOIN products USING (product_id)
