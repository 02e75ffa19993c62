SELECT order_id, a.recovered AS order_date, a.state AS order_date_state,
    b.recovered AS delivery_date, b.state AS delivery_date_state
FROM recovered_dates a JOIN recovered_dates b USING (order_id)
WHERE a.kind = 'order' AND b.kind = 'delivery'
