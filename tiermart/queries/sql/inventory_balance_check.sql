SELECT product_id, warehouse_id, s.snapshot_date, s.stock_on_hand,
    CAST(p.stock_on_hand AS BIGINT) + s.units_received - s.units_dispatched AS expected_stock,
    s.stock_on_hand - expected_stock AS unexplained_units
FROM stock s JOIN stock p USING (product_id, warehouse_id)
WHERE p.snapshot_date = s.snapshot_date - 1 AND unexplained_units <> 0
