-- Not stated: file_name
SELECT order_id, date_key, product_sk, CAST(net AS DOUBLE) AS net_revenue
FROM current_orders LEFT JOIN products USING (product_id)
