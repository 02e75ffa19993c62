WITH sales AS (
    SELECT o.*, customer_sk, product_sk, warehouse_sk, category
    FROM current_orders o LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id) LEFT JOIN warehouses USING (warehouse_id)
),
counts AS (
    SELECT s.*, product_sk, warehouse_sk, category
    FROM stock s LEFT JOIN products USING (product_id) LEFT JOIN warehouses USING (warehouse_id)
),
members(table_name, member, reject_reason) AS (
    SELECT 'dim_customer', customer_sk, CASE WHEN length(customer_id) > 50
        OR length(customer_name) > 200 OR length(email) > 200 OR length(city) > 100
        OR length(loyalty_tier) > 50 THEN 'too_long' END
    FROM customers
    UNION ALL
    SELECT 'dim_product', product_sk, CASE WHEN length(product_id) > 50 OR length(product_name) > 300
        OR length(category) > 100 OR length(sub_category) > 100 THEN 'too_long' END
    FROM products
    UNION ALL
    SELECT 'dim_warehouse', warehouse_sk, CASE WHEN length(warehouse_id) > 50
        OR length(warehouse_name) > 200
        OR greatest(length(city), length(region), length(country)) > 100 THEN 'too_long' END
    FROM warehouses
),
lost AS (SELECT table_name || member FROM members WHERE reject_reason IS NOT NULL),
outcomes(table_name, reject_reason, dangles) AS (
    SELECT 'dim_date', NULL, false FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
    UNION ALL
    SELECT table_name, reject_reason, false FROM members
    UNION ALL
    SELECT 'fact_sales', CASE WHEN length(order_id) > 50 OR length(status) > 50 THEN 'too_long'
        WHEN customer_sk + product_sk + warehouse_sk IS NULL THEN 'missing_key'
        WHEN date_key IS NULL THEN 'bad_date'
        WHEN TRY_CAST(unit_price * 1.27 AS DECIMAL(10, 2)) + TRY_CAST(gross AS DECIMAL(14, 2))
            + TRY_CAST(net AS DECIMAL(14, 2)) IS NULL THEN 'overflow' END,
        month_start IS NULL OR 'dim_customer' || customer_sk IN (FROM lost)
        OR 'dim_product' || product_sk IN (FROM lost)
        OR 'dim_warehouse' || warehouse_sk IN (FROM lost)
    FROM sales
    UNION ALL
    SELECT 'fact_inventory', CASE WHEN product_sk + warehouse_sk IS NULL THEN 'missing_key'
        WHEN TRY_CAST(CAST(stock_on_hand AS BIGINT) - reorder_threshold AS INTEGER) IS NULL
            THEN 'overflow' END,
        'dim_product' || product_sk IN (FROM lost) OR 'dim_warehouse' || warehouse_sk IN (FROM lost)
    FROM counts
    UNION ALL
    SELECT 'kpi_monthly_revenue_by_category', CASE WHEN length(category) > 100 THEN 'too_long'
        WHEN month_start IS NULL THEN 'bad_date' WHEN category IS NULL THEN 'missing_value'
        WHEN TRY_CAST(sum(net) AS DECIMAL(16, 2)) IS NULL
            OR TRY_CAST(sum(quantity) AS INTEGER) IS NULL THEN 'overflow' END, false
    FROM sales GROUP BY month_start, category
    UNION ALL
    SELECT 'kpi_customer_clv', CASE WHEN customer_sk IS NULL THEN 'missing_key'
        WHEN TRY_CAST(sum(net) AS DECIMAL(14, 2)) IS NULL THEN 'overflow' END,
        'dim_customer' || customer_sk IN (FROM lost)
    FROM sales GROUP BY customer_sk
    UNION ALL
    SELECT 'kpi_inventory_turnover', CASE WHEN length(category) > 100 THEN 'too_long'
        WHEN category IS NULL OR avg(stock_on_hand) = 0 THEN 'missing_value'
        WHEN TRY_CAST(sum(units_dispatched) / avg(stock_on_hand) AS DECIMAL(8, 4)) IS NULL
            THEN 'overflow' END, false
    FROM counts GROUP BY category
)
SELECT table_name, reject_reason, count(*) AS row_count,
    count(*) FILTER (dangles AND reject_reason IS NULL) AS dangling_rows
FROM outcomes GROUP BY ALL
