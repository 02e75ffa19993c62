SELECT product_id, warehouse_id, snapshot_date, stock_on_hand, reorder_threshold,
    CAST(stock_on_hand AS BIGINT) - reorder_threshold AS stock_vs_threshold,
    stock_on_hand < reorder_threshold AS needs_reorder
FROM stock QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id, warehouse_id)
