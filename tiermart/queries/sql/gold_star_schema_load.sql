SELECT 'dim_customer' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS control_total
FROM customers
UNION ALL SELECT 'dim_product', count(*), NULL FROM products
UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM warehouses
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2020-01-01', NULL
UNION ALL SELECT 'fact_sales', count(*), sum(net) FROM current_orders
UNION ALL SELECT 'fact_inventory', count(*), sum(units_dispatched) FROM stock
UNION ALL
SELECT 'kpi_monthly_revenue_by_category', count(*), sum(total)
FROM (SELECT sum(net) AS total FROM current_orders LEFT JOIN products USING (product_id)
      GROUP BY month_start, category)
UNION ALL
SELECT 'kpi_customer_clv', count(*), sum(total)
FROM (SELECT sum(net) AS total FROM current_orders LEFT JOIN customers USING (customer_id)
      GROUP BY customer_sk)
UNION ALL
SELECT 'kpi_inventory_turnover', count(*), sum(total)
FROM (SELECT sum(units_dispatched) AS total FROM stock LEFT JOIN products USING (product_id)
      GROUP BY category)
