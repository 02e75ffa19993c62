SELECT DISTINCT * FROM order_events
