WITH ordered AS (
    SELECT product_id, warehouse_id, month_start, sum(quantity) AS units FROM dated_orders
    GROUP BY ALL
),
counted AS (
    SELECT product_id, warehouse_id,
        CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start,
        sum(units_dispatched) AS units, avg(stock_on_hand) AS avg_stock
    FROM stock GROUP BY ALL
)
SELECT product_id, warehouse_id, month_start,
    CAST(coalesce(ordered.units, 0) AS BIGINT) AS units_ordered,
    CAST(coalesce(counted.units, 0) AS BIGINT) AS units_dispatched, avg_stock
FROM ordered FULL JOIN counted USING (product_id, warehouse_id, month_start)
