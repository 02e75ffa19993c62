WITH alerts AS (
    SELECT *, (
        SELECT avg(units_dispatched) FROM stock s
        WHERE s.product_id = l.product_id AND s.warehouse_id = l.warehouse_id
            AND s.snapshot_date >= l.snapshot_date - 27
    ) AS demand
    FROM (SELECT * FROM stock QUALIFY
          snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id, warehouse_id)) l
    WHERE stock_on_hand < reorder_threshold
)
SELECT product_id, warehouse_id, snapshot_date, stock_on_hand, reorder_threshold,
    CAST(reorder_threshold AS BIGINT) - stock_on_hand AS shortfall, demand AS mean_daily_dispatch,
    CASE WHEN demand > 0 THEN greatest(stock_on_hand, 0) / demand END AS days_of_cover
FROM alerts
