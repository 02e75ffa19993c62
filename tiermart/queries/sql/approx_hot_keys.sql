SELECT key_column, key_value, count(*) AS rows_estimate
FROM order_events UNPIVOT (key_value FOR key_column IN (customer_id, product_id, warehouse_id))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM order_events)
