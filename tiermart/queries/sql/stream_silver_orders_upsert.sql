SELECT order_id, event_id, customer_id, product_id, warehouse_id, order_day AS order_date, quantity,
    CAST(unit_price * 1.27 AS DOUBLE) AS unit_price_usd, coalesce(discount, 0.00) AS discount,
    status AS order_status, order_updated_at
FROM current_orders
