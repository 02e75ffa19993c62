-- Not stated: file_name
SELECT * FROM order_events
