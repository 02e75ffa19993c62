WITH first_events AS (SELECT * FROM order_events WHERE order_updated_at > TIMESTAMP '2020-01-01'),
taken_events AS (
    SELECT *,
        order_id || customer_id || order_date || product_id || quantity || unit_price IS NOT NULL
            AS valid
    FROM (
        SELECT * FROM first_events
        UNION ALL BY NAME
        SELECT * FROM page_records WHERE order_updated_at >
            (SELECT coalesce(max(order_updated_at), TIMESTAMP '2020-01-01') FROM first_events)
    )
),
taken_stock AS (
    FROM inventory_snapshots
    UNION ALL BY NAME
    SELECT r.*, file_name, dropped_at AS landed_at
    FROM file_records r JOIN inventory_drop_files USING (file_id)
),
taken_crm AS (SELECT * FROM crm_customers WHERE updated_at > TIMESTAMP '2020-01-01'),
sales AS (
    SELECT category,
        CAST(quantity AS DECIMAL(19, 0)) * unit_price * 1.27 * (1 - coalesce(discount, 0)) AS net,
        CASE WHEN regexp_full_match(order_date, '20(2\d|30)-\d\d-\d\d')
            THEN date_trunc('month', TRY_CAST(order_date AS DATE)) END AS month_start,
        CASE WHEN customer_id IN (SELECT customer_id FROM taken_crm) THEN customer_id END AS buyer
    FROM taken_events LEFT JOIN products USING (product_id) WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_updated_at DESC, event_id DESC) = 1
),
counts AS (
    SELECT category, coalesce(units_dispatched, 0) AS dispatched
    FROM taken_stock s LEFT JOIN products USING (product_id)
    WHERE product_id || warehouse_id || snapshot_date || stock_on_hand || reorder_threshold
        IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, snapshot_date
        ORDER BY s.landed_at DESC, file_name DESC, file_id DESC, line_number DESC, s.record_id DESC
    ) = 1
),
offered_events AS (
    SELECT order_updated_at FROM order_events UNION ALL SELECT order_updated_at FROM page_records
)
SELECT 'bronze_orders' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS control_total
FROM taken_events
UNION ALL SELECT 'bronze_inventory', count(*), NULL FROM taken_stock
UNION ALL SELECT 'bronze_crm', count(*), NULL FROM taken_crm
UNION ALL SELECT 'bronze_product_catalogue', 2 * count(*), NULL FROM product_catalogue
UNION ALL SELECT 'undated_orders', count(*), NULL FROM offered_events WHERE order_updated_at IS NULL
UNION ALL SELECT 'undated_crm', 2 * count(*), NULL FROM crm_customers WHERE updated_at IS NULL
UNION ALL SELECT 'quarantine_orders', count(*), NULL FROM taken_events WHERE NOT valid
UNION ALL SELECT 'silver_orders', count(*), NULL FROM sales
UNION ALL SELECT 'fact_sales', count(*), sum(net) FROM sales
UNION ALL SELECT 'silver_inventory', count(*), NULL FROM counts
UNION ALL SELECT 'fact_inventory', count(*), sum(dispatched) FROM counts
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM taken_crm
UNION ALL SELECT 'dim_product', count(*), NULL FROM products
UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM warehouses
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2020-01-01', NULL
UNION ALL
SELECT 'kpi_monthly_revenue_by_category', count(DISTINCT (month_start, category)), sum(net)
FROM sales
UNION ALL SELECT 'kpi_customer_clv', count(DISTINCT [buyer]), sum(net) FROM sales
UNION ALL SELECT 'kpi_inventory_turnover', count(DISTINCT [category]), sum(dispatched) FROM counts
