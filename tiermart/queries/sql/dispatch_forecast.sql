-- Not stated: forecast_units
SELECT product_id, warehouse_id, snapshot_date, units_dispatched, baseline_units
FROM stock JOIN (
    SELECT product_id, warehouse_id, avg(units_dispatched) AS baseline_units
    FROM stock WHERE snapshot_date < DATE '2023-12-18' GROUP BY ALL
) USING (product_id, warehouse_id)
WHERE snapshot_date >= DATE '2023-12-18'
