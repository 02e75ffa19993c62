WITH taken_events AS (SELECT * FROM checked_events WHERE order_updated_at > TIMESTAMP '2020-01-01'),
taken_crm AS (SELECT * FROM crm_customers WHERE updated_at > TIMESTAMP '2020-01-01'),
sales AS (
    SELECT month_start, category, net,
        CASE WHEN customer_id IN (SELECT customer_id FROM taken_crm) THEN customer_id END AS buyer
    FROM ranked_events e LEFT JOIN products USING (product_id)
    WHERE order_updated_at > TIMESTAMP '2020-01-01'
    QUALIFY e.age = min(e.age) OVER (PARTITION BY order_id)
)
SELECT 'bronze_orders' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS control_total
FROM taken_events
UNION ALL SELECT 'bronze_inventory', count(*), NULL FROM inventory_snapshots
UNION ALL SELECT 'bronze_crm', count(*), NULL FROM taken_crm
UNION ALL SELECT 'bronze_product_catalogue', count(*), NULL FROM product_catalogue
UNION ALL SELECT 'quarantine_orders', count(*), NULL FROM taken_events WHERE NOT valid
UNION ALL SELECT 'silver_orders', count(*), NULL FROM sales
UNION ALL SELECT 'silver_inventory', count(*), NULL FROM stock
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM taken_crm
UNION ALL SELECT 'dim_product', count(*), NULL FROM products
UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM warehouses
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2020-01-01', NULL
UNION ALL SELECT 'fact_sales', count(*), sum(net) FROM sales
UNION ALL SELECT 'fact_inventory', count(*), sum(units_dispatched) FROM stock
UNION ALL
SELECT 'kpi_monthly_revenue_by_category', count(*), sum(total)
FROM (SELECT sum(net) AS total FROM sales GROUP BY month_start, category)
UNION ALL
SELECT 'kpi_customer_clv', count(*), sum(total)
FROM (SELECT sum(net) AS total FROM sales GROUP BY buyer)
UNION ALL
SELECT 'kpi_inventory_turnover', count(*), sum(total)
FROM (SELECT sum(units_dispatched) AS total FROM stock LEFT JOIN products USING (product_id)
      GROUP BY category)
