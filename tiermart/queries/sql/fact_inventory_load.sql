SELECT product_sk, warehouse_sk, p.product_id, w.warehouse_id,
    CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS date_key,
    stock_on_hand, reorder_threshold, units_received, units_dispatched,
    CAST(stock_on_hand AS BIGINT) - reorder_threshold AS stock_vs_threshold,
    DATE '2024-01-01' AS load_date
FROM stock s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
