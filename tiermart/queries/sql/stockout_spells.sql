WITH empty_days AS (
    SELECT product_id, warehouse_id, snapshot_date AS d FROM stock WHERE stock_on_hand <= 0
),
starts AS (FROM empty_days EXCEPT SELECT product_id, warehouse_id, d + 1 FROM empty_days),
ends AS (FROM empty_days EXCEPT SELECT product_id, warehouse_id, d - 1 FROM empty_days),
spells AS (
    SELECT product_id, warehouse_id, s.d AS start_date, min(e.d) AS end_date
    FROM starts s JOIN ends e USING (product_id, warehouse_id) WHERE e.d >= s.d GROUP BY ALL
)
SELECT spells.*, CAST(end_date - start_date + 1 AS INTEGER) AS spell_days,
    record_id IS NOT NULL AS restocked
FROM spells LEFT JOIN stock s ON s.product_id = spells.product_id
    AND s.warehouse_id = spells.warehouse_id AND snapshot_date = end_date + 1
