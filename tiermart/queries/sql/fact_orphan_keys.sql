WITH used AS (
    SELECT 'fact_sales' AS fact_name,
        unnest(['customer_id', 'product_id', 'warehouse_id']) AS key_column,
        unnest([customer_id, product_id, warehouse_id]) AS key_value
    FROM current_orders
    UNION ALL
    SELECT 'fact_inventory', unnest(['product_id', 'warehouse_id']),
        unnest([product_id, warehouse_id])
    FROM stock
),
known(key_column, key_value) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'warehouse_id', warehouse_id FROM warehouses
)
SELECT *, count(*) AS fact_rows FROM used ANTI JOIN known USING (key_column, key_value) GROUP BY ALL
