SELECT order_id, product_id, warehouse_id, order_day AS order_date, quantity, snapshot_date,
    stock_on_hand, CAST(quantity AS BIGINT) - greatest(stock_on_hand, 0) AS units_short
FROM dated_orders JOIN stock USING (product_id, warehouse_id) WHERE snapshot_date < order_day
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY order_id) AND units_short > 0
